"""Entry point for `python -m storelytics` and for spark-submit."""

from storelytics.cli import main

if __name__ == "__main__":
    main()
