"""Default values for filling nulls. Empty strings are not treated as missing."""

CUSTOMER_DEFAULTS = {
    "company": "N/A",
    "state": "Unknown",
    "postal_code": "00000",
    "phone": "Missing",
    "fax": "N/A",
}
TRACK_DEFAULTS = {"composer": "Unknown"}
