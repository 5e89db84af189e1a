"""Business rule constants. Jobs use them as defaults and accept configurable ones as arguments."""

from decimal import Decimal

# A payment of this amount or more, in any currency, is flagged for compliance.
LARGE_AMOUNT = Decimal("50000.00")

# Fill values for missing merchants and categories during cleaning.
UNKNOWN_MERCHANT = "Unknown Merchant"
UNCATEGORIZED = "Uncategorized"

# Values expected from source systems.
CATEGORIES = (
    "Wire Transfer",
    "ACH Payment",
    "Card Payment",
    "International",
    "Internal Transfer",
    "Check Payment",
)
CURRENCIES = ("USD", "EUR", "GBP", "CAD", "JPY")
COMPLETED, PENDING, FAILED = STATUSES = ("completed", "pending", "failed")

# Category abbreviations used by some source systems.
CATEGORY_ALIASES = {"ACH": "ACH Payment", "Card": "Card Payment"}

# The currency that exchange rates convert to.
HOME_CURRENCY = "USD"

# Expected fee range, as a fraction of the amount.
LOWEST_FEE_RATE = Decimal("0.001")
HIGHEST_FEE_RATE = Decimal("0.005")

# Number of merchants in the merchant performance report.
TOP_MERCHANTS = 10

# Expected distribution of small, medium and large payments: mean amount -> fraction of payments.
AMOUNT_TIERS = {500: 0.80, 5_000: 0.15, 75_000: 0.05}
