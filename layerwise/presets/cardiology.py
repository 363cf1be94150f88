"""Contract for cardiovascular examinations: 13 features and a diagnosis, with no patient key."""

from layerwise.contract import Banding, Field, Kind, Score, TableContract

EXAMINATIONS = TableContract(
    # Clinical columns in file order, with their allowed codes and plausible ranges.
    fields=(
        Field("age", bounds=(18, 100)),
        Field("sex", allowed=(0, 1)),
        Field("cp", allowed=(0, 1, 2, 3)),  # chest pain type
        Field("trestbps", bounds=(50, 250)),  # resting blood pressure
        Field("chol", bounds=(50, 700)),  # cholesterol
        Field("fbs", allowed=(0, 1)),  # fasting blood sugar
        Field("restecg", allowed=(0, 1, 2)),  # resting ECG
        Field("thalach", bounds=(40, 250)),  # maximum heart rate
        Field("exang", allowed=(0, 1)),  # exercise-induced angina
        Field("oldpeak", Kind.REAL, bounds=(0, 10)),  # ST depression
        Field("slope", allowed=(0, 1, 2)),
        Field("ca", allowed=(0, 1, 2, 3, 4)),  # number of major vessels
        Field("thal", allowed=(0, 1, 2, 3)),  # thalassemia
        Field("target", allowed=(0, 1)),  # diagnosis; 1 is positive
    ),
    # Clinical bands with their upper bounds, and thresholds for the heart rate flag and risk score.
    derived=(
        Banding(
            "age_group",
            "age",
            {"under_40": 39, "40_49": 49, "50_59": 59, "60_69": 69, "70_plus": 120},
        ),
        Banding(
            "blood_pressure_category",
            "trestbps",
            {
                "normal": 119,
                "elevated": 129,
                "hypertension_stage_1": 139,
                "hypertension_stage_2": 179,
                "hypertensive_crisis": 300,
            },
        ),
        Banding(
            "cholesterol_category",
            "chol",
            {"desirable": 199, "borderline_high": 239, "high": 1000},
        ),
        Score("low_max_heart_rate", ("thalach < 100",)),
        Score(
            "risk_factor_count",
            ("trestbps >= 140", "chol >= 240", "fbs = 1", "exang = 1"),
        ),
    ),
    id_column="patient_record_id",
    label="target",
    averages={
        "average_age": "age",
        "average_cholesterol": "chol",
        "average_resting_blood_pressure": "trestbps",
    },
)
