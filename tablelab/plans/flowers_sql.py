"""DuckDB SQL stating what the flower dictionary job returns, over a view named ``flowers``."""

FLOWER_SPECIES_CODES_SQL = """
SELECT species, CAST(ROW_NUMBER() OVER (ORDER BY species) - 1 AS INTEGER) AS code, CAST(COUNT(*) AS BIGINT) AS flowers
FROM flowers WHERE species IS NOT NULL GROUP BY species"""
