"""The monitor: parse the vitals of every log record, without cleaning or normalization."""

from pyspark.sql import DataFrame

from vitalstream.operators.readings import parse_readings
from vitalstream.schema import VITALS, columns_of


def monitor(records: DataFrame) -> DataFrame:
    """Return each record's vitals without the device token; all eleven are null if unreadable."""
    return parse_readings(records, VITALS).select("record_id", *columns_of(VITALS))
