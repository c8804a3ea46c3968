"""Domain constants shared by all jobs: metrics, margins, period lengths, macro series and strategies."""

# Flow metrics accumulate over a period; balance metrics are point-in-time values.
FLOW_METRICS = (
    "revenue",
    "cost_of_revenue",
    "gross_profit",
    "operating_income",
    "net_income",
)
BALANCE_METRICS = ("assets", "liabilities")
METRICS = FLOW_METRICS + BALANCE_METRICS

# XBRL concept tags for each metric, in priority order.
METRIC_CONCEPTS = {
    "revenue": (
        "RevenueFromContractWithCustomerExcludingAssessedTax",
        "Revenues",
        "SalesRevenueNet",
        "SalesRevenueGoodsNet",
    ),
    "cost_of_revenue": (
        "CostOfGoodsAndServicesSold",
        "CostOfRevenue",
        "CostOfGoodsSold",
    ),
    "gross_profit": ("GrossProfit",),
    "operating_income": ("OperatingIncomeLoss",),
    "net_income": ("NetIncomeLoss", "ProfitLoss"),
    "assets": ("Assets",),
    "liabilities": ("Liabilities",),
}
TAXONOMY = "us-gaap"
UNIT = "USD"

# Inclusive day-count range for each reporting period type, wide enough for 52/53-week fiscal years.
PERIOD_DAY_RANGES = {
    "quarter": (80, 100),
    "half": (170, 195),
    "ytd9": (260, 285),
    "annual": (350, 380),
}

# Each margin is its numerator divided by revenue. A margin outside the plausible range suggests a filing error.
MARGIN_NUMERATORS = {
    "gross_margin": "gross_profit",
    "operating_margin": "operating_income",
    "net_margin": "net_income",
}
MARGINS = tuple(MARGIN_NUMERATORS)
PLAUSIBLE_MARGIN_RANGE = (-1.0, 1.0)

# Maps each headline macro column to its public series ID.
MACRO_SERIES = {
    "cpi": "CPIAUCSL",
    "retail_sales": "RSXFS",
    "consumer_sentiment": "UMCSENT",
    "unemployment": "UNRATE",
    "fed_funds": "FEDFUNDS",
}
MACROS = tuple(MACRO_SERIES)
OBSERVATION_START = "2013-01-01"

COST_LEADERSHIP = "cost leadership"
DIFFERENTIATION = "differentiation"
STRATEGIES = (COST_LEADERSHIP, DIFFERENTIATION)
