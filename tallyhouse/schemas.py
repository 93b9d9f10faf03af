"""Dataset schema definitions.

CSV columns map to these fields by position, so files load regardless of their header names.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
STRING = StringType()


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


CANDY_COUNTS = make_schema(state=STRING, color=STRING, candy_count=INT)

BIKE_TRIPS = make_schema(
    trip_id=BIGINT,
    starttime=STRING,
    stoptime=STRING,
    bikeid=BIGINT,
    tripduration=INT,
    from_station_id=BIGINT,
    from_station_name=STRING,
    to_station_id=BIGINT,
    to_station_name=STRING,
    usertype=STRING,
    gender=STRING,
    birthyear=INT,
)

FIRE_CALLS = make_schema(
    call_number=BIGINT,
    unit_id=STRING,
    incident_number=BIGINT,
    call_type=STRING,
    call_date=STRING,
    watch_date=STRING,
    call_final_disposition=STRING,
    available_dt_tm=STRING,
    address=STRING,
    city=STRING,
    zipcode=INT,
    battalion=STRING,
    station_area=STRING,
    box=STRING,
    original_priority=STRING,
    priority=STRING,
    final_priority=INT,
    als_unit=BOOLEAN,
    call_type_group=STRING,
    num_alarms=INT,
    unit_type=STRING,
    unit_sequence_in_call_dispatch=INT,
    fire_prevention_district=STRING,
    supervisor_district=STRING,
    neighborhood=STRING,
    location=STRING,
    row_id=STRING,
    delay=FLOAT,
)

# The source data spells the CO2 field with a zero (c02_level).
IOT_DEVICES = make_schema(
    battery_level=BIGINT,
    c02_level=BIGINT,
    cca2=STRING,
    cca3=STRING,
    cn=STRING,
    device_id=BIGINT,
    device_name=STRING,
    humidity=BIGINT,
    ip=STRING,
    latitude=DOUBLE,
    lcd=STRING,
    longitude=DOUBLE,
    scale=STRING,
    temp=BIGINT,
    timestamp_ms=BIGINT,
)

# flight_date is formatted as MMddHHmm and stored as a string to preserve the leading zero.
FLIGHTS = make_schema(
    flight_date=STRING, delay=INT, distance=INT, origin=STRING, destination=STRING
)

EMPLOYEES = make_schema(
    emp_no=BIGINT,
    birth_date=DATE,
    first_name=STRING,
    last_name=STRING,
    gender=STRING,
    hire_date=DATE,
)
SALARIES = make_schema(emp_no=BIGINT, salary=INT, from_date=DATE, to_date=DATE)
TITLES = make_schema(emp_no=BIGINT, title=STRING, from_date=DATE, to_date=DATE)

# A directory of text files stored as a table, one row per line. line_no is 1-based.
RAW_LINES = make_schema(file_name=STRING, line_no=BIGINT, line=STRING)

TABLES = {
    "candy_counts": CANDY_COUNTS,
    "bike_trips": BIKE_TRIPS,
    "fire_calls": FIRE_CALLS,
    "iot_devices": IOT_DEVICES,
    "flights": FLIGHTS,
    "employees": EMPLOYEES,
    "salaries": SALARIES,
    "titles": TITLES,
    "trip_lines": RAW_LINES,
    "fire_lines": RAW_LINES,
    "device_lines": RAW_LINES,
}


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same field names, all typed as strings."""
    return make_schema(**dict.fromkeys(schema.names, STRING))
