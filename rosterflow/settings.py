"""Default job parameters. All of them can be overridden through job arguments."""

from datetime import datetime

# Default as-of time for jobs called from Python, fixed so that reruns are reproducible. The CLI uses the current time.
AS_OF = datetime(2025, 7, 1)

# Earliest timestamp included in the login report.
LOGINS_SINCE = datetime(2023, 1, 1)

# A dashboard tab holds up to 1,500,000 rows, including the header, and is uploaded in batches of 50,000 rows.
LEDGER_LIMIT = 1_499_999
BATCH_ROWS = 50_000

# Products that qualify a subscription for the completion report. IDs are compared as strings.
PRODUCT_IDS = (
    "170209",
    "170210",
    "170219",
    "170220",
    "170221",
    "170223",
    "170226",
    "170230",
    "729842",
)

# Modules, and the rules with the same IDs, that do not count towards completion.
EXCLUDED_MODULE_IDS = (
    5,
    6,
    10,
    16,
    21,
    25,
    31,
    39,
    48,
    65,
    66,
    67,
    68,
    69,
    70,
    71,
    72,
    73,
    74,
    75,
    104,
    107,
)

# The engagement report covers the latest campaigns whose name contains the search text.
CAMPAIGN_SEARCH = "Newsletter"
CAMPAIGN_COUNT = 6
HORIZONS = (1, 2, 4, 6)
