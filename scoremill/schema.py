"""Column names, categorical values and encodings for the lender's data."""

# Columns of a monthly record, in file order.
RECORD_COLUMNS = (
    "record_id",
    "customer_id",
    "month_name",
    "customer_name",
    "age",
    "ssn",
    "occupation",
    "annual_income",
    "monthly_inhand_salary",
    "num_bank_accounts",
    "num_credit_card",
    "interest_rate",
    "num_of_loan",
    "type_of_loan",
    "delay_from_due_date",
    "num_of_delayed_payment",
    "changed_credit_limit",
    "num_credit_inquiries",
    "credit_mix",
    "outstanding_debt",
    "credit_utilization_ratio",
    "credit_history_age",
    "payment_of_min_amount",
    "total_emi_per_month",
    "amount_invested_monthly",
    "payment_behaviour",
    "monthly_balance",
    "credit_score",
)
IDENTIFIER_COLUMNS = ("record_id", "customer_id", "customer_name", "ssn")
CATEGORICAL_COLUMNS = (
    "month_name",
    "occupation",
    "credit_mix",
    "payment_of_min_amount",
    "payment_behaviour",
    "credit_score",
)
FREE_TEXT_COLUMNS = ("type_of_loan", "credit_history_age")
MEASURE_COLUMNS = tuple(
    c
    for c in RECORD_COLUMNS
    if c not in IDENTIFIER_COLUMNS + CATEGORICAL_COLUMNS + FREE_TEXT_COLUMNS
)
# Measures that arrive as strings in the source data.
NUMERIC_TEXT_COLUMNS = (
    "age",
    "annual_income",
    "num_of_loan",
    "num_of_delayed_payment",
    "changed_credit_limit",
    "outstanding_debt",
    "amount_invested_monthly",
)
TEXT_COLUMNS = tuple(
    c for c in RECORD_COLUMNS if c not in MEASURE_COLUMNS or c in NUMERIC_TEXT_COLUMNS
)
HISTORY_MONTHS_COLUMN = "credit_history_age_months"
NUMERIC_COLUMNS = (*MEASURE_COLUMNS, HISTORY_MONTHS_COLUMN)
# Numeric-typed measures whose missing values are imputed from the customer's history.
TRACKED_MEASURES = (
    "monthly_inhand_salary",
    "monthly_balance",
    "interest_rate",
    "delay_from_due_date",
    "num_credit_inquiries",
)

LABEL = "credit_score"
CLASS_NAMES = ("Poor", "Standard", "Good")
CLASS_INDICES = range(len(CLASS_NAMES))
PROBABILITY_COLUMNS = tuple(f"p_{name.lower()}" for name in CLASS_NAMES)

UNKNOWN = "Unknown"
# Placeholders that mark an unknown category in the source data.
PLACEHOLDERS = {"occupation": "_______", "credit_mix": "_"}
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
SPENDING_LEVELS = ("Low_spent", "High_spent")
PAYMENT_SIZES = ("Small", "Medium", "Large")
# Loan types and occupations with a flag column. Accountant is omitted as the reference category.
LOAN_TYPES = (
    "Auto Loan",
    "Credit-Builder Loan",
    "Debt Consolidation Loan",
    "Home Equity Loan",
    "Mortgage Loan",
    "Not Specified",
    "Payday Loan",
    "Personal Loan",
    "Student Loan",
)
OCCUPATIONS = (
    "Architect",
    "Developer",
    "Doctor",
    "Engineer",
    "Entrepreneur",
    "Journalist",
    "Lawyer",
    "Manager",
    "Mechanic",
    "Media_Manager",
    "Musician",
    "Scientist",
    "Teacher",
    "Unknown",
    "Writer",
)
LOAN_FLAGS = {
    "loan_" + t.lower().replace(" ", "_").replace("-", "_"): t for t in LOAN_TYPES
}
OCCUPATION_FLAGS = {"occ_" + name.lower(): name for name in OCCUPATIONS}

# Training features, in the order the model expects.
NUMERIC_FEATURES = (
    "month_index",
    "age",
    "annual_income",
    "monthly_inhand_salary",
    "num_bank_accounts",
    "num_credit_card",
    "interest_rate",
    "num_of_loan",
    "delay_from_due_date",
    "num_of_delayed_payment",
    "changed_credit_limit",
    "num_credit_inquiries",
    "credit_mix",
    "outstanding_debt",
    "credit_utilization_ratio",
    "payment_of_min_amount",
    "total_emi_per_month",
    "amount_invested_monthly",
    "monthly_balance",
    "credit_history_age_months",
    "spending_level",
    "payment_size",
    "loan_count",
)
FEATURES = (*NUMERIC_FEATURES, *LOAN_FLAGS, *OCCUPATION_FLAGS)

# Fields of the scoring form.
FORM_TEXT_FIELDS = tuple(c for c in CATEGORICAL_COLUMNS if c != LABEL)
FORM_LIST_FIELD = "type_of_loan"
FORM_FIELDS = (*FORM_TEXT_FIELDS, FORM_LIST_FIELD, *NUMERIC_COLUMNS)

# Model families in tie-breaking order, highest priority first.
MODEL_FAMILIES = ("forest", "boost_a", "boost_b")
PARAMETER_TYPES = {
    "n_estimators": "int",
    "max_depth": "int",
    "learning_rate": "double",
    "min_samples_split": "int",
    "class_weight": "string",
}
SPLITS = ("train", "test")
SEED = 42
NUM_FOLDS = 5
TEST_FRACTION = 0.2
