"""A small made-up feed: raw snapshot lines and their manifest, as tables or as a table folder."""

from __future__ import annotations

from pyspark.sql import functions as F

HEADER = "station_id,num_bikes_available,num_docks_available,last_updated"
RAW = "file_id long, station_id string, num_bikes_available string, num_docks_available string, last_updated string"
DAY = 86_400
START = {2021: 1_609_459_200, 2022: 1_640_995_200, 2023: 1_672_531_200}


def lines(file_id: int, year: int, stations: list[str], n: int = 40) -> list[tuple]:
    """n lines per station, 20 a day, whose counts rise and fall with the station's number."""
    out = []
    for s in stations:
        for i in range(n):
            time = START[year] + i // 20 * DAY + i % 20 * 240
            out.append((file_id, s, str(abs((i * int(s)) % 24 - 12)), "5", str(time)))
    return out


def manifest(spark, files: list[tuple]):
    """``files``: (file_id, year, header, seconds of the last modification)."""
    rows = [(i, f"data/{year}_01_STATIONS.csv", header, seconds) for i, year, header, seconds in files]
    table = spark.createDataFrame(rows, "file_id long, path string, header string, seconds long")
    return table.select("file_id", "path", "header", F.timestamp_seconds("seconds").alias("modified_at"))


def folder(spark, path, stations: list[str]) -> str:
    """Tables with one file for each of 2021, 2022 and 2023, and two tuning candidates that tie."""
    root = str(path)
    raw = [x for i, year in enumerate(START) for x in lines(i, year, stations)]
    spark.createDataFrame(raw, RAW).write.parquet(f"{root}/bike_status.parquet")
    manifest(spark, [(i, year, HEADER, 0) for i, year in enumerate(START)]).write.parquet(f"{root}/status_files.parquet")
    info = [(s, year, 1, "name", 1.0, 2.0, 20, "08005" if s == "1" else "x") for s in stations for year in (2021, 2022)]
    columns = "station_id string, info_year int, altitude int, name string, lat double, lon double, capacity int, post_code string"
    spark.createDataFrame(info, columns).write.parquet(f"{root}/station_info.parquet")
    grid = spark.createDataFrame([(1, 2, 0.1, 2), (0, 2, 0.1, 2)], "candidate int, n_estimators int, learning_rate double, max_depth int")
    grid.write.parquet(f"{root}/tuning_grid.parquet")
    return root
