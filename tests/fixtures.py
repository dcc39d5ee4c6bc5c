"""A small hand-made set of input tables whose report can be worked out by hand.

All stations, places and readings here are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

PLACE_LINES = [
    "name,place,longitude,latitude,elevation",
    "ALPHA,Alder,51.752,-1.258,35",
    "BRAVO,Birch, 10 , 20 , 0",
    "CHARLIE,Cedar,-33.5,151.25,6020",
    "DELTA,Dogwood,60,5,540",
    "DELTA,Elm,61,6,56",
    "DELTA ALT,Fir,62,7,-50",
    "ECHO,Gorse,0,0,100",
    "FOXTROT,Hazel,1,1,10",
    "NOWHERE,Ivy,2,2,20",
]


def catalog_line(stn_id: str, name: str, lat="10.0000", lon="20.0000", elev="30.0", tail="") -> str:
    """A catalogue line laid out at the fixed positions, with trailing blanks cut."""
    line = f"{stn_id:<11} {lat:>8} {lon:>9} {elev:>6}    {name:<30}{tail}"
    return line.rstrip()


STATION_LINES = [
    catalog_line("XX000000001", "ALPHA", tail=" " * 9 + "00001"),
    catalog_line("XX000000002", "BRAVO"),
    catalog_line("XX000000003", "CHARLIE"),
    catalog_line("XX000000004", "DELTA"),
    catalog_line("XX000000004", "DELTA ALT"),
    catalog_line("XX000000005", "ECHO"),
    catalog_line("XX000000006", "ECHO"),
    catalog_line("XX000000007", "FOXTROT"),
]

OBSERVATION_LINES = [
    "XX000000001,20150919,TAVG,999,,,S,",
    "XX000000001,20150920,TMAX,190,,,S,",
    "XX000000001,20150920,TAVG,128,,,S,",
    "XX000000001,20150920,PRCP,5",
    "XX000000001,20150920,AWND,33",
    "XX000000002,20150920,TMIN,10",
    "XX000000002,20150920,TMAX,41",
    "XX000000002,20150920,PRCP,0",
    "XX000000003,20150920,TMIN,-100",
    "XX000000003,20150920,SNWD,30",
    "XX000000003,20150920,PRCP,4",
    "XX000000004,20150920,TAVG,42",
    "XX000000004,20150920,SNOW,12",
    "XX000000004,20150920,PRCP,3",
    "XX000000006,20150920,TAVG,300",
    "XX000000005,20150920,TAVG,200",
    "XX000000007,20150920,TAVG,-999",
    "XX000000007,20150920,TMAX,0",
    "XX000000099,20150920,TAVG,100",
]

# place: temp_source, condition, temperature, pressure, humidity, time of day
EXPECTED_30200920 = {
    "Alder": ("TAVG", "Rain", 15.36, 100779.34, 66, "08:44"),
    "Birch": ("TMAX", "Sunny", 49.20, 90574.84, 46, "02:38"),
    "Cedar": ("TMIN", "Snow", -12.00, 51917.13, 76, "07:03"),
    "Dogwood": ("TAVG", "Snow", 5.04, 98405.37, 43, "01:21"),
    "Elm": ("TAVG", "Snow", 5.04, 104257.79, 68, "00:26"),
    "Fir": ("TAVG", "Snow", 5.04, 105576.37, 42, "01:51"),
    "Gorse": ("TAVG", "Sunny", 36.00, 93327.85, 62, "10:09"),
    "Hazel": ("TMAX", "Sunny", 0.00, 106762.59, 21, "01:28"),
    "Ivy": ("imputed", "Sunny", 24.00, 98023.34, 38, "02:03"),
}


def readings_rows(lines):
    rows = []
    for seq, line in enumerate(lines, start=1):
        parts = line.split(",") + [None] * 8
        rows.append((seq, parts[0], parts[1], parts[2], parts[3], None, None, None, None))
    return rows


READINGS_SCHEMA = (
    "seq bigint, stn_id string, rec_date string, element string, value string, "
    "m_flag string, q_flag string, s_flag string, obs_time string"
)


def write_tables(spark: SparkSession, folder: str, observation_lines=OBSERVATION_LINES) -> str:
    """Write the fixture as the Parquet tables a job reads, and return the folder."""
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(readings_rows(observation_lines), READINGS_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/readings.parquet"
    )
    spark.createDataFrame(
        [(i, line) for i, line in enumerate(STATION_LINES, start=1)], "line_no bigint, line string"
    ).coalesce(1).write.parquet(f"{folder}/station_catalog.parquet")
    spark.createDataFrame(
        [(i, line) for i, line in enumerate(PLACE_LINES, start=1)], "line_no bigint, line string"
    ).coalesce(1).write.parquet(f"{folder}/place_list.parquet")
    return folder
