"""Warehouse schema and constraints: four dimensions, three fact tables and one report."""

from starmart.operators.tables import Field, TableSpec

MONEY_TYPE = "decimal(18,2)"

PROFILE_COLUMNS = ("age", "job", "marital", "education", "default")
SEGMENT_COLUMNS = ("job", "marital")
SCHOOL_COLUMNS = ("ope_id", "school_name", "school_type", "zip_code", "state_code")
LOAN_KEY = ("ope_id", "academic_year", "quarter_n")
LOAN_MEASURES = (
    "recipients_n",
    "loans_originated_n",
    "loan_amount_usd",
    "disbursement_amount_usd",
)
CAMPAIGN_COLUMNS = (
    "contact_date",
    "balance",
    "contact",
    "duration",
    "campaign",
    "poutcome",
    "previous",
    "pdays",
    "subscribed",
)

DIM_COUNTRY = TableSpec(
    "dim_country",
    (
        Field("country_code", required=True, max_length=3, fixed_width=True),
        Field("country_name", required=True, max_length=100),
    ),
    surrogate_key="country_skey",
    key_order=("country_code", "country_name"),
    unique_key=("country_code",),
)

DIM_INDICATOR = TableSpec(
    "dim_indicator",
    (
        Field("indicator_code", required=True, max_length=50),
        Field("indicator_name", required=True, max_length=255),
    ),
    surrogate_key="indicator_skey",
    key_order=("indicator_code", "indicator_name"),
    unique_key=("indicator_code",),
)

DIM_SCHOOL = TableSpec(
    "dim_school",
    (
        Field("ope_id", required=True, max_length=10),
        Field("school_name", required=True, max_length=255),
        Field("school_type", max_length=50),
        Field("zip_code", max_length=10),
        Field("state_code", max_length=10),
    ),
    surrogate_key="school_skey",
    key_order=SCHOOL_COLUMNS,
    unique_key=("ope_id",),
)

DIM_BANKING_CLIENT = TableSpec(
    "dim_banking_client",
    (
        Field("age", "int", required=True),
        Field("job", required=True, max_length=50),
        Field("marital", required=True, max_length=15),
        Field("education", max_length=20),
        Field("default", "boolean"),
    ),
    surrogate_key="client_skey",
    key_order=PROFILE_COLUMNS,
    unique_key=PROFILE_COLUMNS,
)

FACT_BANKING_CAMPAIGN = TableSpec(
    "fact_banking_campaign",
    (
        Field("client_skey", "bigint", reserved=True),
        Field("contact_date", "date", required=True),
        Field("duration_seconds", "int", reserved=True),
        Field("campaign_contacts", "smallint", reserved=True),
        Field("pdays_since_last_contact", "int", reserved=True),
        Field("previous_contacts", "smallint", reserved=True),
        Field("target_subscribed", "boolean", reserved=True),
        Field("contact_method", max_length=15, reserved=True),
        Field("poutcome_result", max_length=50, reserved=True),
        Field("balance", MONEY_TYPE),
        Field("contact", max_length=20),
        Field("duration", "int"),
        Field("campaign", "int"),
        Field("poutcome", max_length=50),
        Field("previous", "int"),
        Field("pdays", "int"),
        Field("subscribed", "boolean", required=True, default=False),
    ),
    surrogate_key="campaign_skey",
    key_order=CAMPAIGN_COLUMNS,
)

FACT_STUDENT_LOAN = TableSpec(
    "fact_student_loan",
    (
        Field("ope_id", required=True, max_length=10),
        Field("academic_year", required=True, max_length=10),
        Field("quarter_n", "int", required=True),
        Field("recipients_n", "bigint", required=True),
        Field("loans_originated_n", "bigint", required=True),
        Field("loan_amount_usd", MONEY_TYPE, required=True),
        Field("disbursement_amount_usd", MONEY_TYPE, required=True),
    ),
    surrogate_key="loan_agg_skey",
    key_order=(*LOAN_KEY, *LOAN_MEASURES),
    unique_key=LOAN_KEY,
)

FACT_INDICATOR_VALUE = TableSpec(
    "fact_indicator_value",
    (
        Field("country_code", required=True),
        Field("indicator_code", required=True),
        Field("year", "int", required=True),
        Field("value", "double", required=True),
    ),
)

REPORT_MARKETING_METRICS = TableSpec(
    "report_marketing_metrics",
    (
        Field("job", max_length=50),
        Field("marital", max_length=15),
        Field("total_contacts", "bigint"),
        Field("total_subscribed", "bigint"),
        Field("conversion_rate", "double"),
    ),
)

# Layers are written in this order so that dimensions load before the facts that reference them.
LAYERS = {
    "dimensions": (DIM_COUNTRY, DIM_INDICATOR, DIM_SCHOOL, DIM_BANKING_CLIENT),
    "facts": (FACT_BANKING_CAMPAIGN, FACT_STUDENT_LOAN, FACT_INDICATOR_VALUE),
    "reports": (REPORT_MARKETING_METRICS,),
}
TABLES = tuple(spec for layer in LAYERS.values() for spec in layer)

# Fact columns that reference a dimension's natural key column of the same name.
FOREIGN_KEYS = {
    FACT_STUDENT_LOAN: {"ope_id": DIM_SCHOOL},
    FACT_INDICATOR_VALUE: {
        "country_code": DIM_COUNTRY,
        "indicator_code": DIM_INDICATOR,
    },
}
