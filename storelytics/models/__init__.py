"""Models trained on the store's historical data.

Each predictive model holds out the latest invoices, trains on the data available before them, and
returns the actual outcome alongside its prediction for evaluation.
"""
