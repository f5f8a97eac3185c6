"""Build SCD Type 2 customer history from edits and match invoices to customer versions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, struct, when

from storelytics.functions import zero_if_null
from storelytics.operators.timelines import with_running
from storelytics.plans.links import join_parent
from storelytics.sources.schemas import CUSTOMER_DETAILS, INVOICE_CUSTOMER
from storelytics.sources.scratch import materialize
from storelytics.sources.store import Store

_CUSTOMER = "customer_id"


def is_valid_edit() -> Column:
    """Return a predicate that matches edits with a non-null customer id and timestamp."""
    return isnotnull(_CUSTOMER) & isnotnull("edited_at")


def customer_versions(store: Store) -> DataFrame:
    """Return each numbered `version` of a customer's details, valid in [valid_from, valid_to)."""
    customers = store["store_customer"]
    edits = store["customer_edit"].filter(is_valid_edit())
    details = struct(*CUSTOMER_DETAILS)
    null_ts = lit(None).cast("timestamp_ntz")
    edits = edits.groupBy(_CUSTOMER, col("edited_at").alias("valid_from"))
    edits = materialize(edits.agg(max_by(details, "edit_id").alias("details")))
    initial = customers.select(
        _CUSTOMER, null_ts.alias("valid_from"), details.alias("details")
    )
    edited_ids = edits.select(_CUSTOMER).distinct()

    running_agg = partial(with_running, owner=_CUSTOMER, order=["valid_from"])
    records = initial.join(edited_ids, _CUSTOMER, "left_semi").union(edits)
    records = running_agg(records, "last", F.max, struct("valid_from", "details"))
    changes = records.filter(~col("details").eqNullSafe(col("last.details"))).drop(
        "last"
    )
    changes = running_agg(materialize(changes), "earlier", F.sum, lit(1))
    periods = running_agg(changes, "valid_to", F.min, col("valid_from"), backwards=True)

    unedited = initial.join(edited_ids, _CUSTOMER, "left_anti")
    return periods.unionByName(unedited, allowMissingColumns=True).select(
        _CUSTOMER,
        (zero_if_null("earlier") + 1).alias("version"),
        "valid_from",
        "valid_to",
        "details.*",
    )


def with_version(store: Store, versions: DataFrame) -> DataFrame:
    """Return every invoice with the customer `version` as of its date, or null if none applies.

    Most invoices match their customer's first version, so only the rest need an as-of lookup.
    """
    invoice_date = col("invoice_date")
    columns = store["invoice"].columns
    initial = versions.filter("version = 1").select(
        _CUSTOMER, "version", "valid_from", "valid_to"
    )
    invoices = join_parent(store, INVOICE_CUSTOMER, store["invoice"], initial, "left")
    is_later = (invoice_date >= col("valid_to")).eqNullSafe(True)
    first_version = when(
        invoice_date >= coalesce("valid_from", invoice_date), col("version")
    )
    early_invoices = invoices.filter(~is_later).select(
        *columns, first_version.alias("version")
    )

    changes = versions.filter("version > 1").selectExpr(
        _CUSTOMER, "valid_from AS invoice_date", "version AS begun"
    )
    events = (
        invoices.filter(is_later)
        .select(columns)
        .unionByName(changes, allowMissingColumns=True)
    )
    # Version changes have a null invoice id, so they sort before invoices with the same timestamp.
    order_by = ["invoice_date", "invoice_id"]
    versioned_events = with_running(
        events, "version", F.max, col("begun"), _CUSTOMER, order_by
    )
    return early_invoices.unionByName(
        versioned_events.filter("begun IS NULL").drop("begun")
    )
