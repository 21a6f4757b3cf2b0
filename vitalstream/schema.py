"""Reading and alert schemas shared by all jobs."""

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A field of a reading: its JSON payload key, column name and SQL type."""

    key: str
    column: str
    sql_type: str

    @property
    def is_text(self) -> bool:
        return self.sql_type == "STRING"

    @property
    def feature_column(self) -> str:
        """The model input column: the encoded column if categorical, otherwise the raw column."""
        return f"{self.column}_code" if self.is_text else self.column


AGE = Field("Age", "age", "INT")
SEX = Field("Sex", "sex", "STRING")
CHEST_PAIN_TYPE = Field("ChestPainType", "chest_pain_type", "STRING")
RESTING_BP = Field("RestingBP", "resting_bp", "INT")
CHOLESTEROL = Field("Cholesterol", "cholesterol", "INT")
FASTING_BS = Field("FastingBS", "fasting_bs", "INT")
RESTING_ECG = Field("RestingECG", "resting_ecg", "STRING")
MAX_HR = Field("MaxHR", "max_hr", "INT")
EXERCISE_ANGINA = Field("ExerciseAngina", "exercise_angina", "STRING")
OLDPEAK = Field("Oldpeak", "oldpeak", "FLOAT")
ST_SLOPE = Field("ST_Slope", "st_slope", "STRING")
DEVICE = Field("DEVICE_ID", "device_id", "STRING")
PREDICTION = Field("prediction", "prediction", "INT")

# Models expect the vitals in this order.
VITALS = (
    AGE,
    SEX,
    CHEST_PAIN_TYPE,
    RESTING_BP,
    CHOLESTEROL,
    FASTING_BS,
    RESTING_ECG,
    MAX_HR,
    EXERCISE_ANGINA,
    OLDPEAK,
    ST_SLOPE,
)
CATEGORIES = tuple(field for field in VITALS if field.is_text)
MEASURES = tuple(field for field in VITALS if not field.is_text)
READING = (*VITALS, DEVICE)
ALERT = (*READING, PREDICTION)

# Aliases that some devices send instead of the canonical vocabulary labels.
LABEL_ALIASES = {RESTING_ECG: {"Abnormal": "ST"}}


def columns_of(fields: Iterable[Field]) -> list[str]:
    """Return the column names of the fields, in order."""
    return [field.column for field in fields]


def ddl_of(fields: Iterable[Field], widen: bool = False) -> str:
    """Build a Spark DDL schema string. ``widen`` makes ``oldpeak`` a double, as it is in alerts."""
    return ", ".join(
        f"{field.column} {'DOUBLE' if widen and field == OLDPEAK else field.sql_type}"
        for field in fields
    )
