"""Denormalized student profiles: roster rows joined to school, counselor and code lookups."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from rosterlink.functions.text import EXACT_COLLATION, collate_text
from rosterlink.operators.ranking import first_per_key
from rosterlink.plans.roster import select_best_eligible_rows, get_school_names

# Lowest grade in which students are assigned a counselor.
FIRST_COUNSELED_GRADE = 6

PROFILE_COLUMNS = (
    "id",
    "ln",
    "fn",
    "bd",
    "sc",
    "nm",
    "gr",
    "ad",
    "cy",
    "st",
    "zc",
    "tl",
    "cl",
    "pg",
    "pem",
    "sem",
    "sn",
    "mn",
    "gn",
    "fna",
    "lna",
    "counselor",
    "u11",
    "ell",
    "gg",
    "ggn",
    "tg",
    "ld",
    "lf",
    "sp",
    "cid",
    "resolved_race",
    "home_lang",
    "con_lang",
)

_CODE_KEY = ("tc", "fc", "cd")


@dataclass(frozen=True)
class CodeLookup:
    """Maps a student's `code` column to an `output` column using code table entries for `field`."""

    name: str
    code: str
    field: str
    output: str


# Both language columns share the same code list.
CODE_LOOKUPS = (
    CodeLookup("fluency", code="lf", field="LF", output="ell"),
    CodeLookup("race", code="ard", field="EC", output="resolved_race"),
    CodeLookup("home_lang", code="hl", field="HL", output="home_lang"),
    CodeLookup("con_lang", code="cl", field="HL", output="con_lang"),
)


@dataclass(frozen=True)
class LookupTables:
    """The school, staff, supplement and code tables used to enrich student rows."""

    loc: DataFrame
    tch: DataFrame
    sup: DataFrame
    cod: DataFrame

    def describe(
        self, students: DataFrame, collation: str = EXACT_COLLATION
    ) -> DataFrame:
        """Left join every lookup table to `students`, setting `<lookup>_found` to true on a match.

        Codes are compared using `collation`. If several rows match as a result, the first is used,
        ordered by the uncollated table, field and code values.
        """

        def join_lookup(
            df: DataFrame, name: str, table: DataFrame, *join_keys: str
        ) -> DataFrame:
            return df.join(
                table.withColumn(f"{name}_found", lit(True)), list(join_keys), "left"
            )

        staff = self.tch.selectExpr("sc", "tn AS cu", "te")
        students = join_lookup(students, "school", get_school_names(self.loc), "sc")
        students = join_lookup(students, "counselor", staff, "sc", "cu")
        students = join_lookup(
            students, "supplement", self.sup.select("sc", "sn", "ard"), "sc", "sn"
        )
        for spec in CODE_LOOKUPS:
            keyed = students.withColumn(
                "_code", collate_text(col(spec.code), collation)
            )
            students = join_lookup(
                keyed, spec.name, self._descriptions(spec, collation), "_code"
            )
        return students.drop("_code")

    def _descriptions(self, spec: CodeLookup, collation: str) -> DataFrame:
        table, field, code = (
            collate_text(col(column), collation) for column in _CODE_KEY
        )
        codes = self.cod.filter((table == "STU") & (field == spec.field))
        codes = codes.withColumn("_code", code)
        if collation != EXACT_COLLATION:
            codes = first_per_key(codes, ["_code"], _CODE_KEY)
        return codes.select("_code", col("de").alias(spec.output))


def student_profiles(
    stu: DataFrame, lookups: LookupTables, collation: str = EXACT_COLLATION
) -> DataFrame:
    """Build one profile per roster student. Unknown codes yield nulls and never drop a row."""
    students = select_best_eligible_rows(
        stu, *stu.drop("id").columns, collation=collation
    )
    counselor = when(col("gr") >= FIRST_COUNSELED_GRADE, col("te")).otherwise("")
    return (
        lookups.describe(students, collation)
        .withColumns({"bd": to_date("bd"), "counselor": counselor})
        .select(*PROFILE_COLUMNS)
    )


def count_lookup_outcomes(
    stu: DataFrame, lookups: LookupTables, collation: str = EXACT_COLLATION
) -> DataFrame:
    """Count roster students with a null, unmatched or matched join key, per school and lookup."""
    join_keys = {"school": "sc", "counselor": "cu", "supplement": "sn"}
    join_keys |= {spec.name: spec.code for spec in CODE_LOOKUPS}
    outcomes = [
        struct(
            lit(name).alias("lookup"),
            col(key).isNotNull().alias("has_key"),
            col(f"{name}_found").isNotNull().alias("found"),
        )
        for name, key in join_keys.items()
    ]
    students = select_best_eligible_rows(
        stu, "sc", "sn", "cu", "lf", "hl", "cl", collation=collation
    )
    return (
        lookups.describe(students, collation)
        .select("sc", inline(array(*outcomes)))
        .groupBy("sc", "lookup")
        .agg(
            count_if(~col("has_key")).alias("no_key"),
            count_if(col("has_key") & ~col("found")).alias("not_found"),
            count_if("found").alias("resolved"),
        )
    )
