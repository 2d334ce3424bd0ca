"""Fact-table schema and the names shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw extract column names in the order of the fact columns they feed.
RAW_COLUMNS = [
    "estu_consecutivo",
    "estu_inst_departamento",
    "estu_prgm_academico",
    "estu_snies_prgmacademico",
    "estu_prgm_municipio",
    "inst_nombre_institucion",
    "mod_competen_ciudada_punt",
    "mod_comuni_escrita_punt",
    "mod_ingles_punt",
    "mod_lectura_critica_punt",
    "mod_razona_cuantitat_punt",
    "punt_global",
]

TEXT_COLUMNS = [
    "student_id",
    "department",
    "program",
    "program_code",
    "municipality",
    "institution",
]

SCORE_COLUMNS = [
    "score_citizenship",
    "score_writing",
    "score_english",
    "score_reading",
    "score_quantitative",
    "score_global",
]

FACT_COLUMNS = TEXT_COLUMNS + SCORE_COLUMNS + ["year"]

# Raw name -> fact name.
RAW_TO_FACT = dict(zip(RAW_COLUMNS, TEXT_COLUMNS + SCORE_COLUMNS))

DEFAULT_METRIC = "score_global"


def fact_schema() -> T.StructType:
    fields = [T.StructField(c, T.StringType(), True) for c in TEXT_COLUMNS]
    fields += [T.StructField(c, T.DoubleType(), True) for c in SCORE_COLUMNS]
    fields.append(T.StructField("year", T.IntegerType(), True))
    return T.StructType(fields)


def check_metric(metric: str) -> str:
    """Validate a metric name before it reaches a column reference."""
    if metric not in SCORE_COLUMNS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {SCORE_COLUMNS}")
    return metric
