"""Constants for the codes used in the retail tables."""

# Transaction codes in the feed and the stock ledger.
SALE = 1
ADJUSTMENT = 22
TRANSFER_IN = 30
TRANSFER_OUT = 32
COMMISSION_POSTING = 95
TRANSFER_CODES = (TRANSFER_IN, TRANSFER_OUT)
ARCHIVED_CODES = (TRANSFER_IN, TRANSFER_OUT, COMMISSION_POSTING)

# Reason code (gl_ref_no) for commission postings, and the program name set on new ledger rows.
COMMISSION_REASON = 1
PROGRAM_NAME = "commission_settlement"

# Indicator column values.
YES = "Y"
NO = "N"

# Transfer statuses, in lifecycle order.
ENTERED = "I"
APPROVED = "A"
SHIPPED = "S"
CLOSED = "C"

# Shipment line statuses, and the inventory status of received goods.
AWAITED = "A"
RECEIVED = "R"
AVAILABLE_TO_SELL = "ATS"

# Location, document, transfer context and pack types.
STORE = "S"
WAREHOUSE = "W"
TRANSFER_DOCUMENT = "T"
COMMISSION_CONTEXT = "COMM"
BUYER_PACK = "B"

# Costing: the exchange rate type, the price events (initial price, cost change) that determine the
# rate date, the item attribute that enables expenses, and its values that flag a buyer pack.
CONSOLIDATION_RATE = "C"
PRICE_SETTING_EVENTS = (0, 2)
EXPENSE_ATTRIBUTE = 10
FLAGGED_ATTRIBUTE_VALUES = (2, 3)
