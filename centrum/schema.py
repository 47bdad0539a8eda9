"""Column names and schemas of the flight data."""

from pyspark.sql.types import StringType, StructField, StructType, LongType, TimestampNTZType

# The 13 clustering features of a flight record, in their fixed order.
FEATURES = [
    "DayofYear", "DayOfWeek", "CRSDepTime", "CRSArrTime", "DepTime", "ArrTime",
    "CRSElapsedTime", "ArrDelay", "DepDelay", "AirTime", "Distance", "TaxiIn", "TaxiOut",
]

# Columns of a raw flight delivery, in table order.
FLIGHT_COLUMNS = [
    "record_id", "loaded_at", "source_file", "UniqueCarrier", "FlightNum", "TailNum",
    "Origin", "Dest", *FEATURES, "Cancelled", "Diverted",
]

# Raw flight deliveries as they land: ids and load time typed, everything else text.
FLIGHT_SCHEMA = StructType(
    [StructField("record_id", LongType()), StructField("loaded_at", TimestampNTZType())]
    + [StructField(c, StringType()) for c in FLIGHT_COLUMNS[2:]]
)

# The same columns as a CSV export delivers them: every column a string.
