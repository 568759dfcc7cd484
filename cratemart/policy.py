"""Business rules shared across jobs. Job-specific rules are defined alongside their job."""

from datetime import date
from decimal import Decimal

# The accounting date range. Reports use the closing day as their default as-of date.
OPENING_DAY = date(2021, 1, 1)
CLOSING_DAY = date(2025, 12, 31)

# Seed for all reproducible random sampling.
SEED = 42

# The sales tax (ITBIS) rate, and the net-to-gross ratio after the average discount of 5%.
SALES_TAX_RATE = Decimal("0.18")
FLAT_NET_RATE = Decimal("0.95")

# The fiscal year starts in July, the trading weekend on Friday. Paydays are days of the month.
FISCAL_START_MONTH = 7
WEEKEND_START = 5
PAYDAYS = (15, 28, 29, 30, 31)

# Seasonal demand multipliers for January to December, relative to a baseline month.
MONTH_FACTORS = (0.95, 0.90, 1.00, 1.05, 1.00, 1.15, 1.25, 1.20, 0.95, 1.00, 1.10, 1.40)

# Demand multipliers on and around a public holiday, relative to a regular day.
BEFORE_HOLIDAY_FACTOR = 1.1
HOLIDAY_FACTOR = 0.6
AFTER_HOLIDAY_FACTOR = 0.9

# Invoice statuses.
ISSUED = "Emitida"
PAID = "Pagada"
VOIDED = "Anulada"

# Customer segments from best to worst. Outlets without a valid segment default to the last.
SEGMENTS = ("A", "B", "C+", "C-", "D", "E")
DEFAULT_SEGMENT = "E"

# Statuses for active employees and sites, and for operational vehicles.
ACTIVE = "Activo"
OPERATIONAL = "Operativo"

# Default report labels for missing or unmatched references.
UNKNOWN = "Unknown"
NO_PROMOTION = "Sin Promoción"
