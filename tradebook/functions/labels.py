"""Code tables: job status, document status and the other enum codes, decoded to labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Job status labels of the aging reports, by status code.
AGING_STATUS = {
    0: "Draft", 100: "Raised By Client", 200: "Sent For Approval", 300: "Rejected",
    400: "Approved", 500: "PreApproved", 600: "Auction", 700: "Partly Booked", 800: "Booked",
    900: "Partly Delivered", 1000: "Delivered", 1500: "Lost Stem", 9000: "Cancelled",
    10000: "Invoiced", 15000: "Closed",
}

# Job status labels of the ledgers, by status code.
LEDGER_STATUS = {
    0: "Draft", 100: "RaisedByClient", 200: "Pending Credit Approval", 300: "Rejected",
    400: "Credit Approved", 500: "PreApproved", 600: "Auction", 650: "PartlyBooked",
    700: "PartlyBooked", 800: "Booked", 900: "PartlyDelivered", 1000: "Delivered",
    1500: "LostStem", 9000: "Cancelled", 10000: "Invoiced", 15000: "Closed",
}

# Job status labels of the management reports, by status code.
MANAGEMENT_STATUS = {
    0: "Draft", 100: "Raised By Client", 200: "Pending Credit Approval", 300: "Credit Rejected",
    400: "Credit Approved", 500: "PreApproved", 600: "Auction", 650: "Partly Booked",
    700: "Partly Booked", 800: "Booked", 900: "Partly Delivered", 1000: "Delivered",
    1500: "Lost Stem", 9000: "Cancelled Stem", 10000: "Invoiced", 15000: "Closed",
}

# Seller document status; a null status reads as uninvoiced.
SELLER_INVOICE_STATUS = {
    0: "Uninvoiced", 10: "Invoice Received", 20: "Pending Approval", 30: "Invoice Approved",
    40: "Partly Paid", 50: "Paid",
}

# Customer document status; a null status reads as uninvoiced.
CUSTOMER_INVOICE_STATUS = {
    0: "Uninvoiced", 10: "Invoice Created", 20: "Pending Approval", 30: "Invoice Approved",
    40: "Invoice Sent", 50: "Partly Received", 60: "Received",
}

# Document type codes.
INVOICE_TYPE = {0: "Invoice", 1: "Credit Note", 2: "Debit Note"}

# Settlement of a seller document in the aging report.
PAYABLE_TYPE = {0: "Not Paid", 1: "Partly Paid", 2: "Paid"}

# Settlement of documents in the ledgers and management reports, per side.
SETTLEMENT_LABELS = {
    "seller": {0: "Not paid", 1: "Partly paid", 2: "Paid"},
    "customer": {0: "Not received", 1: "Partly received", 2: "Received"},
}

# Cancellation terms of a cancelled line.
CANCEL_TYPE = {0: "With Penalty", 1: "Without Penalty"}

# Trade types of a line.
TRADE_TYPE = {0: "Spot", 1: "Contract"}


def decode(code: Column, labels: Mapping[int, str], default: Column | str | None = None) -> Column:
    """Label of an integer code from a literal map; unlisted codes give ``default`` (NULL)."""
    pairs = []
    for key, value in labels.items():
        pairs += [F.lit(key), F.lit(value)]
    label = F.try_element_at(F.create_map(*pairs), code)
    if default is None:
        return label
    if isinstance(default, str):
        default = F.lit(default)
    return F.coalesce(label, default)
