"""Track, artist, album and genre sales reports for domestic and international markets.

A market is the set of customers whose home country equals `market` under the store's collation;
the billing address is not used. Reports on tracks and individual artists group by id, so entities
with the same name stay separate. Reports grouped by name merge them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    rank,
    struct,
    when,
    year,
)

from storelytics.functions import ColumnOrName, zero_if_null
from storelytics.functions.money import to_money, money_sum, percent
from storelytics.functions.text import fold
from storelytics.operators.ranking import top_per_group, with_global_rank
from storelytics.plans.activity import dated_invoices
from storelytics.plans.catalog import genre_names, tracks_with_parents
from storelytics.plans.labels import in_market, normalize_labels
from storelytics.plans.links import join_parent
from storelytics.plans.sales import (
    HOME_MARKET,
    genre_totals,
    genres_abroad,
    invoices_for_customers,
    invoices_with_country,
    market_lines,
    market_revenue,
    market_sales,
    track_totals,
)
from storelytics.sources.schemas import LINE_TRACK
from storelytics.sources.scratch import materialize
from storelytics.sources.store import Source, Store, open_store

MARKET_SALES_VIEW = "market_track_sales"


def market_track_sales(
    spark: SparkSession,
    source: Source,
    market: str = HOME_MARKET,
    view: str = MARKET_SALES_VIEW,
) -> DataFrame:
    """Create or replace a temp view of a market's line-level sales and return it as a DataFrame.

    Only tracks with a genre, an album and an artist are included.
    """
    store = open_store(spark, source)
    lines = market_lines(store, market)
    sales = join_parent(
        store, LINE_TRACK, lines, tracks_with_parents(store, "genre", "artist")
    )
    sales.select(
        "invoice_line_id",
        "revenue",
        "track_id",
        "track_name",
        "genre_name",
        "artist_name",
    ).createOrReplaceTempView(view)
    return spark.table(view)


def top_tracks(
    spark: SparkSession, source: Source, market: str = HOME_MARKET, k: int = 5
) -> DataFrame:
    """Return a market's top `k` tracks by revenue, with genres. Ties go to the lowest track id."""
    sales = market_sales(open_store(spark, source), market, "genre", "artist")
    top_k = sales.orderBy(desc("revenue"), "track_id").limit(k)
    return top_k.select(
        "track_name",
        "genre_name",
        col("revenue").alias("total_sales"),
        col("quantity").alias("total_quantity"),
    )


def top_artists(
    spark: SparkSession, source: Source, market: str = HOME_MARKET, k: int = 1
) -> DataFrame:
    """Return a market's top `k` artists by revenue, including tracks without a genre."""
    return (
        market_sales(open_store(spark, source), market, "artist")
        .groupBy("artist_id", "artist_name")
        .agg(money_sum("revenue").alias("total_sales"))
        .orderBy(desc("total_sales"), "artist_id")
        .limit(k)
        .drop("artist_id")
    )


def top_artist_genres(
    spark: SparkSession, source: Source, market: str = HOME_MARKET
) -> DataFrame:
    """Return each artist's sales rank and highest-revenue genre in a market."""
    store = open_store(spark, source)
    genres = genre_names(store).withColumn("genre", struct("genre_id", "genre_name"))
    by_genre = (
        market_sales(store, market, "artist")
        .groupBy("artist_id", "artist_name", "genre_id")
        .agg(money_sum("revenue").alias("revenue"))
        .join(genres, "genre_id", "left")
    )
    # The minimum sort key selects the highest revenue (nulls last), then the lowest genre id.
    sort_key = struct(isnull("revenue"), -col("revenue"), "genre", "revenue")
    artists = by_genre.groupBy("artist_id", "artist_name").agg(
        money_sum("revenue").alias("total_sales"),
        F.min(when(isnotnull("genre"), sort_key)).alias("best"),
    )
    ranked = with_global_rank(
        materialize(artists), "artist_id", "total_sales", "artist_rank"
    )
    return ranked.select(
        "artist_id",
        "artist_name",
        "total_sales",
        "artist_rank",
        "best.genre.genre_name",
        col("best.revenue").alias("genre_sales"),
    )


def artist_revenue(
    spark: SparkSession, source: Source, market: str = HOME_MARKET
) -> DataFrame:
    """Return the market sales view's revenue per artist name, in descending order."""
    store = open_store(spark, source)
    return (
        normalize_labels(store, market_revenue(store, market), "artist_name")
        .groupBy("artist_name")
        .agg(money_sum("revenue").alias("artist_revenue"))
        .orderBy(desc("artist_revenue"), store.text_key("artist_name"))
    )


def artist_revenue_folded(
    spark: SparkSession, source: Source, market: str = HOME_MARKET
) -> DataFrame:
    """Compute `artist_revenue` with case- and accent-insensitive matching.

    Both the country and the artist name are folded before comparison. Each artist is labeled with
    the stored spelling that sorts first, along with the number of spellings that were merged.
    """
    store = open_store(spark, source)
    customers = store["store_customer"].filter(fold("country") == fold(lit(market)))
    return (
        track_totals(store, invoices_for_customers(store, customers))
        .join(tracks_with_parents(store, "genre", "artist"), "track_id")
        .groupBy("artist_name")
        .agg(money_sum("revenue").alias("revenue"))
        .groupBy(fold("artist_name").alias("folded"))
        .agg(
            F.min("artist_name").alias("artist_name"),
            count("artist_name").alias("spellings"),
            money_sum("revenue").alias("artist_revenue"),
        )
        .drop("folded")
    )


def genre_sales_share(
    spark: SparkSession, source: Source, market: str = HOME_MARKET
) -> DataFrame:
    """Return each genre's percentage of the market sales view's revenue, in descending order."""
    store = open_store(spark, source)
    genres = _revenue_per_genre(store, market_revenue(store, market))
    total = F.sum("total_revenue").over(Window.partitionBy())
    shares = genres.select(
        "genre_name", percent("total_revenue", total).alias("genre_percentage")
    )
    return shares.orderBy(desc("genre_percentage"), store.text_key("genre_name"))


def genre_sales_rank(
    spark: SparkSession, source: Source, market: str = HOME_MARKET
) -> DataFrame:
    """Rank the genres in the market sales view by revenue."""
    store = open_store(spark, source)
    genres = _revenue_per_genre(store, market_revenue(store, market))
    return rank_genres(genres, store.text_key("genre_name"))


def global_genre_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, units and rank per genre across all invoices, with or without a customer."""
    store = open_store(spark, source)
    genres = genre_totals(store, store["invoice"])
    genres = genres.toDF("genre_name", "total_revenue", "total_quantity")
    return rank_genres(genres, store.text_key("genre_name"))


def album_promotion_picks(
    spark: SparkSession, source: Source, market: str = HOME_MARKET, genres: int = 3
) -> DataFrame:
    """Select the best-selling album in each of a market's top genres for promotion.

    Genres are ranked on all their sales, including tracks without an album, so a top genre may
    have no album in the result. Ties are broken by name in ascending order.
    """
    store = open_store(spark, source)
    top_genres = (
        _revenue_per_genre(store, market_sales(store, market, "genre"))
        .orderBy(desc("total_revenue"), store.text_key("genre_name"))
        .limit(genres)
    )
    label_cols = "genre_name", "album_title", "artist_name"
    albums = (
        normalize_labels(
            store, market_sales(store, market, "genre", "artist"), *label_cols
        )
        .groupBy(*label_cols)
        .agg(money_sum("revenue").alias("revenue"))
    )
    order_by = [
        desc("revenue"),
        store.text_key("album_title"),
        store.text_key("artist_name"),
    ]
    top_albums = top_per_group(albums, "genre_name", order_by, 1, "rn")
    return top_albums.join(broadcast(top_genres.select("genre_name")), "genre_name")


def top_genres_abroad(
    spark: SparkSession, source: Source, market: str = HOME_MARKET
) -> DataFrame:
    """Return the best-selling genre in each non-null country outside the market, keeping ties."""
    store = open_store(spark, source)
    genres = genres_abroad(store, market).select(
        "country", "genre_name", col("revenue").alias("total_revenue")
    )
    order_by = [desc("total_revenue")]
    top_genres = top_per_group(
        genres, "country", order_by, 1, "genre_rank", keep_ties=True
    )
    return top_genres.orderBy(store.text_key("country"), store.text_key("genre_name"))


def genre_market_comparison(
    spark: SparkSession, source: Source, market: str = HOME_MARKET
) -> DataFrame:
    """Compare each foreign country's genre revenue shares with the market's, in percentage points.

    A genre with sales on only one side of the comparison has a share of 0 on the other.
    """
    store = open_store(spark, source)
    invoices = invoices_with_country(store).filter(isnotnull("country"))
    sales = materialize(
        genre_totals(store, invoices, "country")
        .filter(isnotnull("genre_name"))
        .select("country", "genre_name", zero_if_null("revenue").alias("revenue"))
    )
    foreign = sales.filter(~in_market(store, market))

    # Collect the home market's revenue per genre into an array and add it to each foreign country.
    genre_revenue = struct("genre_name", col("revenue").alias("home_revenue"))
    home_mix = (
        sales.filter(in_market(store, market)).agg(collect_list(genre_revenue)).scalar()
    )
    baseline = (
        foreign.select("country").distinct().select("country", home_mix.alias("mix"))
    )
    combined = (
        foreign.unionByName(
            baseline.select("country", inline("mix")), allowMissingColumns=True
        )
        .groupBy("country", "genre_name")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("home_revenue").alias("home_revenue"),
        )
    )
    shares = combined.select(
        "country",
        "genre_name",
        _percent_within("revenue", "country").alias("share_percent"),
        _percent_within("home_revenue", "country").alias("home_share_percent"),
    )
    gap = col("share_percent") - col("home_share_percent")
    return shares.withColumn("gap_points", to_money(gap))


def genre_yearly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each named genre's annual global revenue, share, rank and year-over-year rank gain."""
    store = open_store(spark, source)
    invoices = dated_invoices(store).withColumn("sales_year", year("invoice_date"))
    sales = (
        genre_totals(store, invoices, "sales_year")
        .filter(isnotnull("genre_name"))
        .select(
            "sales_year",
            "genre_name",
            to_money(zero_if_null("revenue")).alias("total_revenue"),
        )
    )
    ranked = sales.withColumns(
        {
            "share_percent": _percent_within("total_revenue", "sales_year"),
            "genre_rank": _genre_rank("sales_year"),
        }
    )
    prev_year_window = (
        Window.partitionBy("genre_name").orderBy("sales_year").rangeBetween(-1, -1)
    )
    rank_gain = F.max("genre_rank").over(prev_year_window) - col("genre_rank")
    return ranked.withColumn("rank_gain", rank_gain)


def rank_genres(
    genres: DataFrame, tiebreaker: ColumnOrName = "genre_name"
) -> DataFrame:
    """Add `genre_rank` by descending `total_revenue` and sort by it. Expects one row per genre."""
    return genres.withColumn("genre_rank", _genre_rank()).orderBy(
        "genre_rank", tiebreaker
    )


def _genre_rank(*partition_cols: str) -> Column:
    """Rank by descending revenue. Genres are a small fixed set, so window partitions stay small."""
    return (
        rank()
        .over(Window.partitionBy(*partition_cols).orderBy(desc("total_revenue")))
        .cast("long")
    )


def _revenue_per_genre(store: Store, sales: DataFrame) -> DataFrame:
    by_genre = normalize_labels(store, sales, "genre_name").groupBy("genre_name")
    return by_genre.agg(money_sum("revenue").alias("total_revenue"))


def _percent_within(amount_col: str, group_col: str) -> Column:
    return percent(
        zero_if_null(amount_col), F.sum(amount_col).over(Window.partitionBy(group_col))
    )
