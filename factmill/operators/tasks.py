"""Build extraction tasks (one per document, observation year and variable) and their prompts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    exists,
    explode,
    length,
    listagg,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    transform,
    when,
)

from factmill.functions.money import NUMBER, extract_amounts, millions
from factmill.functions.values import normalize_labels
from factmill.operators.retrieval import build_topics
from factmill.operators.sizing import broadcast_if_small
from factmill.settings import OBSERVATION_YEARS
from factmill.sources.schemas import TASK_KEY

# Fallback for variables that do not define a system message.
DEFAULT_SYSTEM_MESSAGE = "Return raw JSON only."
# The last observation year that uses a variable's early hint.
LAST_EARLY_YEAR = 2008
# The variable spec columns used to render prompts.
PROMPT_TEMPLATE_COLUMNS = [
    "variable",
    "system_msg",
    "template",
    "hint_early",
    "hint_late",
]


def active_variables(specs: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the variables to extract and score: those that are registered and have a query."""
    return specs.join(queries, "variable", "left_semi")


def explode_obs_years(
    topics: DataFrame, years: Collection[int] | None = None
) -> DataFrame:
    """Explode to one row per ``obs_year`` that ``doc_year`` covers, limited to ``years`` if set."""
    covered_years = sequence(col("doc_year") - (OBSERVATION_YEARS - 1), "doc_year")
    tasks = topics.withColumn("obs_year", explode(covered_years))
    return tasks if years is None else tasks.filter(col("obs_year").isin(list(years)))


def validate_year_coverage(passages: DataFrame, years: Collection[int] | None) -> None:
    """Raise ``LookupError`` if a requested year is not covered by any report, e.g. a typo."""
    if years is None:
        return
    report_years = passages.agg(collect_set("year")).first()[0]
    covered_years = {
        year - offset for year in report_years for offset in range(OBSERVATION_YEARS)
    }
    if missing_years := sorted(set(years) - covered_years):
        raise LookupError(
            f"no chosen report covers {', '.join(map(str, missing_years))}"
        )


def planned_tasks(
    passages: DataFrame, variables: DataFrame, years: Collection[int] | None = None
) -> DataFrame:
    """Return all tasks for the documents in ``passages``, with their ``cik`` and ``doc_year``."""
    tasks = explode_obs_years(
        build_topics(passages, variables.select("variable")), years
    )
    return tasks.select(*TASK_KEY, "cik", "doc_year")


def with_prompts(tasks: DataFrame, specs: DataFrame) -> DataFrame:
    """Replace each task's ``context`` with its ``system_msg`` and rendered ``prompt``.

    The context is substituted last, so braces in a report are never treated as placeholders.
    """
    is_early = col("obs_year") <= LAST_EARLY_YEAR
    hint = when(is_early, col("hint_early")).otherwise(col("hint_late"))
    substitutions = {
        "{year}": col("obs_year").cast("string"),
        "{hint}": coalesce(hint, lit("")),
        "{context}": col("context"),
    }
    prompt = col("template")
    for placeholder, value in substitutions.items():
        prompt = replace(prompt, lit(placeholder), value)
    return tasks.join(
        broadcast_if_small(specs.select(*PROMPT_TEMPLATE_COLUMNS)), "variable"
    ).select(
        *tasks.drop("context").columns,
        coalesce("system_msg", lit(DEFAULT_SYSTEM_MESSAGE)).alias("system_msg"),
        prompt.alias("prompt"),
    )


def prompt_volume(prompts: DataFrame) -> DataFrame:
    """Count the calls a run would make and the characters it would send, per variable."""
    n_chars = length("system_msg").cast("long") + length("prompt")
    return prompts.groupBy("variable").agg(
        count("*").alias("n_tasks"),
        count_if(col("ids") == "").alias("n_without_context"),
        F.sum(n_chars).alias("total_chars"),
        F.max(n_chars).alias("max_chars"),
    )


def leaked_answers(
    truth: DataFrame, variables: DataFrame, queries: DataFrame
) -> DataFrame:
    """Count labelled tasks with a leaked answer, per variable and prompt or query field (``place``).

    An expected value in a prompt or query inflates accuracy. A number is leaked if it appears as
    a numeral or money amount, ignoring sign; 0 is excluded because templates use it as an example.
    A list is leaked if any of its labels appears.
    """
    text_cols = ["system_msg", "template", "hint_early", "hint_late", "queries"]
    query_texts = queries.groupBy("variable").agg(
        listagg("query_text", "\n").alias("queries")
    )
    texts = variables.join(query_texts, "variable").unpivot(
        "variable", text_cols, "place", "text"
    )
    numerals = regexp_extract_all("text", lit(NUMBER), 0)
    figures = transform(
        concat(numerals, extract_amounts("text")), lambda text: F.abs(millions(text))
    )
    texts = texts.dropna().withColumns({"figures": figures, "text": lower("text")})

    number, text = col("value_num"), col("text")
    has_number = (number != 0) & array_contains("figures", F.abs(number))
    has_label = exists(
        array_remove(normalize_labels("value_labels"), ""), lambda x: text.contains(x)
    )
    return (
        truth.filter(col("value_type").isin("number", "labels"))
        .join(broadcast_if_small(texts), "variable")
        .groupBy("variable", "place")
        .agg(
            count("*").alias("n_labelled"),
            count_if(has_number | has_label).alias("n_leaked"),
        )
    )
