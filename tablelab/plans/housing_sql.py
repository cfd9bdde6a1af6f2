"""DuckDB SQL stating what the deterministic housing jobs return, over ``housing_blocks``."""

_COLS = ["med_inc", "house_age", "ave_rooms", "ave_bedrms", "population", "ave_occup", "latitude",
         "longitude", "med_house_val"]

_STATS = "s AS (SELECT " + ", ".join(
    f"AVG({c}) AS {c}_mu, STDDEV_POP({c}) AS {c}_sd" for c in _COLS) + " FROM housing_blocks)"

_MASKED = "m AS (SELECT block_id, " + ", ".join(
    f"CASE WHEN abs({c} - {c}_mu) > 3 * {c}_sd THEN NULL ELSE {c} END AS {c}" for c in _COLS
) + " FROM housing_blocks, s)"

HOUSING_OUTLIER_MASK_SQL = f"WITH {_STATS}, {_MASKED}\nSELECT * FROM m"

HOUSING_TRIMMED_SQL = f"WITH {_STATS}, {_MASKED}\nSELECT * FROM m WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in _COLS)

HOUSING_COLUMN_PROFILE_SQL = f"WITH {_STATS}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(COUNT({c}) AS BIGINT) AS present,
       CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS nulls, AVG({c}) AS mean, VAR_SAMP({c}) AS variance,
       STDDEV_POP({c}) AS deviation, CAST(MIN({c}) AS DOUBLE) AS min, CAST(MAX({c}) AS DOUBLE) AS max,
       CAST(COUNT(CASE WHEN abs({c} - {c}_mu) > 3 * {c}_sd THEN 1 END) AS BIGINT) AS outlier_cells
FROM housing_blocks, s GROUP BY {c}_mu, {c}_sd""" for c in _COLS)

HOUSING_VALUE_INDEX_SQL = """
SELECT block_id, CAST(ROW_NUMBER() OVER (ORDER BY block_id) - 1 AS BIGINT) AS row_index, med_house_val
FROM housing_blocks"""

HOUSING_MAP_POINTS_SQL = """
SELECT block_id, latitude, longitude, med_house_val AS value FROM housing_blocks"""

HOUSE_VALUE_BANDS_FROM_CLUSTERS_SQL = """
SELECT cluster, CAST(COUNT(*) AS BIGINT) AS blocks, MIN(med_house_val) AS min_value, MAX(med_house_val) AS max_value
FROM block_clusters GROUP BY cluster"""
