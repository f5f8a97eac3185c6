"""Read-only reports. Each takes a SparkSession and a source and returns a DataFrame.

Unless a report says otherwise: strings are compared exactly, nulls form their own group and sort
below all other values, sums ignore nulls and return null if there are no non-null values, and
ratios are rounded once to two decimal places, with halves rounded away from zero.
"""
