"""Access to a data directory's input tables and the intermediate results common to many jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from factmill.operators.index import PassageIndex
from factmill.operators.replies import resolve_replies
from factmill.operators.retrieval import query_hits
from factmill.operators.rules import extract_by_rule
from factmill.operators.scoring import judge
from factmill.operators.sizing import inline_if_small
from factmill.operators.tasks import active_variables, planned_tasks
from factmill.operators.truth import ground_truth
from factmill.session import configure_session
from factmill.settings import RunSettings
from factmill.sources.schemas import PASSAGE_KEY, RUN_TASK_KEY
from factmill.sources.storage import Folder
from factmill.sources.tables import read_table, table_path


@dataclass(frozen=True)
class JobInputs:
    spark: SparkSession
    data_dir: str
    settings: RunSettings = RunSettings()

    def __post_init__(self) -> None:
        configure_session(self.spark)

    def table(self, name: str, repartition_by: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, repartition_by)

    def has(self, name: str) -> bool:
        """Return whether an optional table exists in the data directory."""
        return Folder(self.spark, table_path(self.data_dir, name)).exists()

    def filings(self) -> DataFrame:
        return self.table("filings", ["doc_id"])

    def passages(self) -> DataFrame:
        return self.table("passages", PASSAGE_KEY)

    def annotations(self) -> DataFrame:
        return self.table("doc_annotations", ["file_id"])

    def replies(self) -> DataFrame:
        return self.table("model_replies", RUN_TASK_KEY)

    def queries(self) -> DataFrame:
        return self._queries

    def variables(self) -> DataFrame:
        """Return the specifications of the variables to extract and score."""
        return self._variables

    def tasks(self) -> DataFrame:
        """Return one task per value to extract from the passages."""
        return planned_tasks(
            self.table("passages"), self.variables(), self.settings.years
        )

    def truth(self) -> DataFrame:
        """Return the expected value for each labelled task."""
        return ground_truth(self.annotations())

    def answers(self) -> DataFrame:
        """Return the resolved answer for each logged run and task."""
        return resolve_replies(self.replies(), self.settings.calls)

    def judged_runs(self) -> DataFrame:
        """Score the logged answers against the ground truth."""
        return judge(
            self.answers(), self.truth(), self.variables(), self.settings.bounds
        )

    def hits(self, variables: DataFrame | None = None) -> DataFrame:
        """Return the top passages per query and document, optionally filtered to ``variables``."""
        queries = self.queries()
        if variables is not None:
            queries = inline_if_small(queries.join(variables, "variable", "left_semi"))
        return query_hits(
            PassageIndex.fit(self.passages()), queries, self.settings.retrieval
        )

    def rule_extractions(self, hits: DataFrame | None = None) -> DataFrame:
        """Run rule-based extraction on the passages."""
        return extract_by_rule(
            self.hits() if hits is None else hits,
            self.table("passages"),
            self.variables(),
            self.table("label_vocab"),
            self.settings.retrieval,
            self.settings.years,
        )

    def judged_rules(self) -> DataFrame:
        """Score the rule-based extractions against the ground truth."""
        return judge(
            self.rule_extractions(),
            self.truth(),
            self.variables(),
            self.settings.bounds,
        )

    @cached_property
    def _queries(self) -> DataFrame:
        return inline_if_small(self.table("variable_queries"))

    @cached_property
    def _variables(self) -> DataFrame:
        return inline_if_small(
            active_variables(self.table("variable_specs"), self.queries())
        )
