"""DuckDB SQL stating what the student summary jobs return, over a view named ``students``."""

_FLAGS = ["gender", "tutoring", "extracurricular", "sports", "music", "volunteering"]
_CATS = ["ethnicity", "parental_education", "parental_support"]

_LABELS = """
CASE
  WHEN column_name = 'gender' THEN CASE code WHEN 0 THEN 'male' WHEN 1 THEN 'female' END
  WHEN column_name IN ('tutoring', 'extracurricular', 'sports', 'music', 'volunteering')
       THEN CASE code WHEN 0 THEN 'no' WHEN 1 THEN 'yes' END
  WHEN column_name = 'ethnicity' THEN CASE code WHEN 0 THEN 'caucasian' WHEN 1 THEN 'african' WHEN 2 THEN 'asian'
       WHEN 3 THEN 'other' END
  WHEN column_name = 'parental_education' THEN CASE code WHEN 0 THEN 'none' WHEN 1 THEN 'high school'
       WHEN 2 THEN 'some college' WHEN 3 THEN 'bachelor' WHEN 4 THEN 'higher' END
  WHEN column_name = 'parental_support' THEN CASE code WHEN 0 THEN 'none' WHEN 1 THEN 'low' WHEN 2 THEN 'moderate'
       WHEN 3 THEN 'high' WHEN 4 THEN 'very high' END
END"""


def _shares(columns):
    pairs = "\n  UNION ALL ".join(
        f"SELECT grade_class, '{c}' AS column_name, CAST({c} AS INTEGER) AS code FROM students "
        f"WHERE grade_class IS NOT NULL AND {c} IS NOT NULL" for c in columns)
    return f"""pairs AS ({pairs}),
counts AS (SELECT grade_class, column_name, code, COUNT(*) AS students FROM pairs GROUP BY 1, 2, 3),
shares AS (
  SELECT grade_class, column_name, code, {_LABELS} AS label, CAST(students AS BIGINT) AS students,
         100.0 * students / SUM(students) OVER (PARTITION BY grade_class, column_name) AS share_pct
  FROM counts)"""


STUDENT_COHORT_REPORT_SQL = f"WITH {_shares(_FLAGS + _CATS)}\nSELECT * FROM shares"

STUDENT_CATEGORY_SHARE_SQL = f"""WITH {_shares(_CATS)}
SELECT column_name, grade_class, code, label, students, share_pct FROM shares"""

STUDENT_FLAG_MAJORITY_SQL = "WITH pairs AS (" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS flag, grade_class, CAST({c} AS DOUBLE) AS value FROM students "
    f"WHERE grade_class IS NOT NULL AND {c} IS NOT NULL" for c in _FLAGS) + """),
stats AS (SELECT flag, grade_class, CAST(COUNT(*) AS BIGINT) AS students, 100.0 * AVG(value) AS pct_one
          FROM pairs GROUP BY flag, grade_class)
SELECT flag, grade_class, students, pct_one,
       CASE WHEN 100 - pct_one >= 50 THEN 0 ELSE 1 END AS majority,
       CASE WHEN 100 - pct_one >= 50 THEN 100 - pct_one ELSE pct_one END AS majority_pct
FROM stats"""

STUDENT_VALUE_COUNTS_SQL = """
SELECT CAST(gender AS INTEGER) AS code, CASE gender WHEN 0 THEN 'male' WHEN 1 THEN 'female' END AS label,
       CAST(COUNT(*) AS BIGINT) AS students, CAST(ROW_NUMBER() OVER (ORDER BY gender) AS INTEGER) AS position
FROM students WHERE grade_class = 0 AND gender IS NOT NULL GROUP BY gender"""

_FEATURES = ["age", "gender", "ethnicity", "parental_education", "study_time_weekly", "absences", "tutoring",
             "parental_support", "extracurricular", "sports", "music", "volunteering"]

STUDENT_CARDINALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {i + 1} AS position,
       CAST(COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) = 1 AS has_null,
       COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) = 2 AS is_binary
FROM students""" for i, c in enumerate(_FEATURES))
