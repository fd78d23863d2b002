"""Defaults for the card dataset: dates, fill values, category levels and cross-validation settings."""

from datetime import date

# Reference date for age calculations. Fixed so that features do not depend on the run date.
AS_OF = date(2018, 2, 1)

# Purchase columns that hold Y or N.
FLAG_COLUMNS = ("authorized_flag", "category_1")

# Fill values used to impute missing purchase fields.
FILL_DEFAULTS = {"category_2": 1.0, "category_3": "A", "merchant_id": "M_ID_00a6ca8a8a"}

# Category levels to one-hot encode. Shared by all logs so that they get the same columns.
CATEGORY_LEVELS = {
    "category_2": (1.0, 2.0, 3.0, 4.0, 5.0),
    "category_3": ("A", "B", "C"),
}

# Expected code range per column. Used only to speed up distinct counts: out-of-range codes
# are still counted.
COMMON_CODE_RANGES = {
    "merchant_category_id": range(-1, 319),
    "state_id": range(-1, 63),
    "city_id": range(-1, 319),
    "subsector_id": range(-1, 63),
    "month_lag": range(-48, 16),
    "year": range(2000, 2064),
}

# Name of the column that holds the purchase count per group.
ROW_COUNT = "transactions_count"

# Purchase columns that are aggregated per month.
MONTHLY_MEASURES = ("purchase_amount", "installments")

# Card attribute columns, and the subset that are unordered categoricals.
CARD_ATTRIBUTES = ("feature_1", "feature_2", "feature_3")
CATEGORICAL_ATTRIBUTES = ("feature_2", "feature_3")

# Cards with a loyalty score strictly below this threshold are outliers.
OUTLIER_THRESHOLD = -30

FOLDS = 5
FOLD_SEED = 15
