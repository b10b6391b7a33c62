"""Small hand-built subscriber rows for operator tests (made up for the
tests, not real accounts)."""

RAW_SCHEMA = (
    "customerID string, gender string, SeniorCitizen bigint, Partner string, Dependents string, tenure bigint, "
    "PhoneService string, MultipleLines string, InternetService string, OnlineSecurity string, OnlineBackup string, "
    "DeviceProtection string, TechSupport string, StreamingTV string, StreamingMovies string, Contract string, "
    "PaperlessBilling string, PaymentMethod string, MonthlyCharges double, TotalCharges string, Churn string"
)

SERVICES = ("OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies")


def customer(**columns):
    """A long-standing customer with every service, but for the given columns."""
    usual = dict.fromkeys(("Partner", "Dependents", "PhoneService", "MultipleLines", "PaperlessBilling", *SERVICES), "Yes") | {
        "customerID": "9000-TESTA", "gender": "Female", "SeniorCitizen": 0, "tenure": 50, "InternetService": "Fiber optic",
        "Contract": "Two year", "PaymentMethod": "Credit card (automatic)", "MonthlyCharges": 100.0, "TotalCharges": "5000", "Churn": "No",
    }
    return usual | columns


NEW_CUSTOMER = customer(
    customerID="9001-TESTB", tenure=0, TotalCharges=" ", MonthlyCharges=40.0, InternetService="DSL", Contract="Month-to-month",
    PaymentMethod="Electronic check", MultipleLines="No", OnlineSecurity="No", DeviceProtection="No", TechSupport="No",
)
NO_SERVICES = customer(
    customerID="9002-TESTC", SeniorCitizen=1, gender="Male", tenure=20, MonthlyCharges=20.0, TotalCharges="400", PhoneService="No",
    MultipleLines="No phone service", InternetService="No", Contract="One year", Churn="Yes", **dict.fromkeys(SERVICES, "No internet service"),
)


def valid_rows():
    return [dict(NEW_CUSTOMER), dict(NO_SERVICES)]
