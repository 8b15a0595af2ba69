"""Column layout and key expressions of student intake records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from landingzone.functions.casts import FLOAT, INT

# The 20 columns of an intake CSV file, in the order of the expected header.
INTAKE_COLUMNS = [
    "Student_ID",
    "Gender",
    "Age",
    "Field_of_Study",
    "High_School_GPA",
    "SAT_Score",
    "University_Ranking",
    "University_GPA",
    "Internships_Completed",
    "Projects_Completed",
    "Certifications",
    "Soft_Skills_Score",
    "Networking_Score",
    "Job_Offers",
    "Starting_Salary",
    "Career_Satisfaction",
    "Years_to_Promotion",
    "Current_Job_Level",
    "Work_Life_Balance",
    "Entrepreneurship",
]

EXPECTED_HEADER = ",".join(INTAKE_COLUMNS)

# Target type of each of the 15 measure columns, in table column order.
MEASURE_TYPES = {
    "Age": INT,
    "High_School_GPA": FLOAT,
    "SAT_Score": INT,
    "University_Ranking": INT,
    "University_GPA": FLOAT,
    "Internships_Completed": INT,
    "Projects_Completed": INT,
    "Certifications": INT,
    "Soft_Skills_Score": INT,
    "Networking_Score": INT,
    "Job_Offers": INT,
    "Starting_Salary": FLOAT,
    "Career_Satisfaction": INT,
    "Years_to_Promotion": INT,
    "Work_Life_Balance": INT,
}

# Archive bookkeeping columns that identify one landed line.
LINE_KEY = ["landing_id", "line_no"]


# White space, by Unicode's rules, around identifiers and names.
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def student_key(c: str | Column = "Student_ID") -> Column:
    """Student_ID trimmed of surrounding whitespace and upper-cased; NULL when empty."""
    col = F.col(c) if isinstance(c, str) else c
    key = F.upper(F.regexp_replace(col, EDGE_WHITESPACE, ""))
    return F.when(key != F.lit(""), key)


def tuple_digest(columns: Sequence[str]) -> Column:
    """16 bytes of the SHA-256 of a tuple of strings: equal for equal tuples only, NULL being equal to NULL."""
    # Each value follows its length, so no two tuples are written alike.
    cells = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in columns]
    return F.substring(F.unhex(F.sha2(F.concat(*cells), 256)), 1, 16)


def normalized_name(c: str | Column = "Field_of_Study") -> Column:
    """A name without surrounding whitespace, lower-cased by Unicode rules."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, EDGE_WHITESPACE, ""))
