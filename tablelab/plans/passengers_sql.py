"""DuckDB SQL stating what the passenger jobs return, over a view named ``passengers``."""

_P = "p AS (SELECT DISTINCT * FROM passengers)"

PASSENGER_MANIFEST_LOAD_SQL = f"""
WITH {_P}
SELECT * FROM p
WHERE survived IN (0, 1) AND pclass IN (1, 2, 3)
  AND (age IS NULL OR age BETWEEN 0 AND 120) AND (fare IS NULL OR fare >= 0)"""

PASSENGER_NULL_PROFILE_SQL = """
WITH n AS (SELECT COUNT(*) AS n,
  COUNT(passenger_id) AS c1, COUNT(survived) AS c2, COUNT(pclass) AS c3, COUNT(name) AS c4,
  COUNT(sex) AS c5, COUNT(CASE WHEN NOT isnan(age) THEN age END) AS c6, COUNT(sib_sp) AS c7,
  COUNT(parch) AS c8, COUNT(ticket) AS c9, COUNT(CASE WHEN NOT isnan(fare) THEN fare END) AS c10,
  COUNT(cabin) AS c11, COUNT(embarked) AS c12 FROM passengers)
SELECT * FROM (
  SELECT 1 AS position, 'passenger_id' AS column_name, 'bigint' AS data_type, c1 AS non_null_count, n - c1 AS null_count FROM n
  UNION ALL SELECT 2, 'survived', 'int', c2, n - c2 FROM n
  UNION ALL SELECT 3, 'pclass', 'int', c3, n - c3 FROM n
  UNION ALL SELECT 4, 'name', 'string', c4, n - c4 FROM n
  UNION ALL SELECT 5, 'sex', 'string', c5, n - c5 FROM n
  UNION ALL SELECT 6, 'age', 'double', c6, n - c6 FROM n
  UNION ALL SELECT 7, 'sib_sp', 'int', c7, n - c7 FROM n
  UNION ALL SELECT 8, 'parch', 'int', c8, n - c8 FROM n
  UNION ALL SELECT 9, 'ticket', 'string', c9, n - c9 FROM n
  UNION ALL SELECT 10, 'fare', 'double', c10, n - c10 FROM n
  UNION ALL SELECT 11, 'cabin', 'string', c11, n - c11 FROM n
  UNION ALL SELECT 12, 'embarked', 'string', c12, n - c12 FROM n)"""

PASSENGER_AGE_IMPUTE_SQL = f"""
WITH {_P}, m AS (SELECT AVG(age) AS mean_age FROM p)
SELECT passenger_id, COALESCE(age, mean_age) AS age, age IS NULL AS imputed FROM p, m"""

_MODE = """mode_port AS (
  SELECT embarked AS port FROM p WHERE embarked IS NOT NULL
  GROUP BY embarked ORDER BY COUNT(*) DESC, embarked LIMIT 1)"""

PASSENGER_EMBARKED_IMPUTE_SQL = f"""
WITH {_P}, {_MODE}
SELECT passenger_id, COALESCE(embarked, (SELECT port FROM mode_port)) AS embarked,
       embarked IS NULL AS imputed FROM p"""

_CODES = """codes AS (
  SELECT sex AS code_sex, CAST(ROW_NUMBER() OVER (ORDER BY sex) - 1 AS INTEGER) AS sex_code
  FROM (SELECT DISTINCT sex FROM p WHERE sex IS NOT NULL))"""

PASSENGER_SEX_ENCODE_SQL = f"""
WITH {_P}, {_CODES}
SELECT passenger_id, sex, sex_code FROM p LEFT JOIN codes ON p.sex = codes.code_sex"""

SURVIVAL_LABEL_MAP_SQL = f"""
WITH {_P}
SELECT passenger_id, survived,
       CASE survived WHEN 0 THEN 'no' WHEN 1 THEN 'yes' END AS survived_label FROM p"""

_FRAME = f"""{_P}, {_CODES}, {_MODE},
frame AS (
  SELECT passenger_id, sex_code, pclass, fare, parch, sib_sp,
         COALESCE(age, (SELECT AVG(age) FROM p)) AS age,
         COALESCE(embarked, (SELECT port FROM mode_port)) AS embarked, survived,
         CASE survived WHEN 0 THEN 'no' WHEN 1 THEN 'yes' END AS survived_label, sex
  FROM p LEFT JOIN codes ON p.sex = codes.code_sex)"""

PASSENGER_MODEL_FRAME_SQL = f"""
WITH {_FRAME}
SELECT passenger_id, sex_code, pclass, fare, parch, sib_sp, age, embarked, survived, survived_label
FROM frame"""

PASSENGER_HOLDOUT_SPLIT_SQL = f"""
WITH {_P}
SELECT passenger_id,
       CAST(('0x' || substr(md5('42:' || CAST(passenger_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.1
       AS in_test
FROM p"""

_RULE = f"""{_P},
r AS (SELECT survived AS actual,
             CASE WHEN lower(regexp_replace(sex, '^\\s+|\\s+$', '', 'g')) = 'female' THEN 1 ELSE 0 END AS predicted
      FROM p WHERE survived IN (0, 1)),
cells AS (SELECT * FROM (VALUES (1, 1, 'TP'), (1, 0, 'FN'), (0, 1, 'FP'), (0, 0, 'TN')) t(actual, predicted, cell)),
counted AS (
  SELECT CAST(c.actual AS INTEGER) AS actual, CAST(c.predicted AS INTEGER) AS predicted, c.cell,
         CAST(COUNT(r.actual) AS BIGINT) AS passengers
  FROM cells c LEFT JOIN r ON c.actual = r.actual AND c.predicted = r.predicted
  GROUP BY c.actual, c.predicted, c.cell)"""

SEX_RULE_CONFUSION_SQL = f"WITH {_RULE}\nSELECT * FROM counted"

SEX_RULE_METRICS_SQL = f"""
WITH {_RULE},
w AS (SELECT SUM(CASE WHEN cell = 'TP' THEN passengers END) AS tp, SUM(CASE WHEN cell = 'FN' THEN passengers END) AS fn,
             SUM(CASE WHEN cell = 'FP' THEN passengers END) AS fp, SUM(CASE WHEN cell = 'TN' THEN passengers END) AS tn
      FROM counted),
m AS (
  SELECT 'accuracy' AS metric, CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + tn + fp + fn) END AS value FROM w
  UNION ALL SELECT 'recall', CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END FROM w
  UNION ALL SELECT 'precision', CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END FROM w
  UNION ALL SELECT 'f1', CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END FROM w)
SELECT metric, CAST(value AS DOUBLE) AS value, CASE WHEN value < 0.6 THEN 'red' ELSE 'green' END AS status FROM m"""

SURVIVAL_RATE_BY_GROUP_SQL = f"""
WITH {_FRAME},
pairs AS (
  SELECT 'sex' AS group_column, sex AS group_value, survived FROM frame WHERE survived IN (0, 1)
  UNION ALL SELECT 'pclass', CAST(pclass AS VARCHAR), survived FROM frame WHERE survived IN (0, 1)
  UNION ALL SELECT 'embarked', embarked, survived FROM frame WHERE survived IN (0, 1)
  UNION ALL SELECT 'parch', CAST(parch AS VARCHAR), survived FROM frame WHERE survived IN (0, 1)
  UNION ALL SELECT 'sib_sp', CAST(sib_sp AS VARCHAR), survived FROM frame WHERE survived IN (0, 1)),
rates AS (
  SELECT group_column, group_value, CAST(COUNT(*) AS BIGINT) AS passengers, 100.0 * AVG(survived) AS rate_pct
  FROM pairs WHERE group_value IS NOT NULL GROUP BY group_column, group_value)
SELECT group_column, group_value, passengers, rate_pct,
       CASE WHEN SUM(rate_pct) OVER (PARTITION BY group_column) = 0 THEN NULL
            ELSE 100.0 * rate_pct / SUM(rate_pct) OVER (PARTITION BY group_column) END AS share_pct
FROM rates"""

PASSENGER_MEAN_BY_GROUP_SQL = f"""
WITH {_FRAME}
SELECT survived_label, 'age' AS measure, CAST(COUNT(*) AS BIGINT) AS passengers, AVG(age) AS mean
FROM frame WHERE survived_label IS NOT NULL GROUP BY survived_label
UNION ALL
SELECT survived_label, 'fare', CAST(COUNT(*) AS BIGINT), AVG(fare)
FROM frame WHERE survived_label IS NOT NULL GROUP BY survived_label"""

PASSENGER_MEASURE_BY_GROUP_SQL = f"""
WITH {_FRAME}
SELECT 'pclass' AS group_column, CAST(pclass AS VARCHAR) AS group_value, 'fare' AS measure,
       CAST(COUNT(*) AS BIGINT) AS passengers, AVG(fare) AS mean
FROM frame WHERE pclass IS NOT NULL GROUP BY pclass"""
