"""The inputs of a job, the tables that jobs share, and the folder that a job writes to."""

from __future__ import annotations

import hashlib
import logging
import threading
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property, partial, wraps

from pyspark.sql import DataFrame, SparkSession

from moodmill.cluster import (
    get_application_dir,
    checkpointed,
    run_concurrently,
    new_temp_path,
)
from moodmill.config import TEST_FOLD, StudySettings
from moodmill.models.examples import Examples
from moodmill.models.representations import Representation, TermFeatures
from moodmill.operators import corpus
from moodmill.operators.lemmas import inflected_forms
from moodmill.operators.normaliser import Normaliser, word_rules
from moodmill.operators.vocabulary import learn_vocabularies
from moodmill.sources.files import SharedPath
from moodmill.sources.reports import Reports
from moodmill.sources.store import StoredTable
from moodmill.sources.tables import read_table, table_path
from moodmill.sources.word_vectors import usable_word_vectors

WORD_LISTS = ("stop_words", "lexicon", "irregular_forms")
CORPUS_INPUTS = ("reviews", *WORD_LISTS)
STUDY_INPUTS = (*CORPUS_INPUTS, "word_vectors")

log = logging.getLogger(__name__)

_build_locks: dict[str, threading.Lock] = defaultdict(threading.Lock)


class Workspace:
    """Reads the tables in ``data_dir`` and keeps what is built from them under ``work_dir``.

    The labelled corpus, the word rules, the prepared corpus and the vocabularies are stored once
    and reused for as long as their input files and the settings that shaped them stay the same.
    Without ``work_dir`` they are kept under ``spark.checkpoint.dir`` for this application only, and
    reports go to a new folder there.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None = None,
        settings: StudySettings = StudySettings(),
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.work_dir = work_dir
        self.settings = settings
        self.output_folder = work_dir or new_temp_path(spark, "reports")
        self._signatures: dict[str, str] = {}

    def read(self, table: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table, *columns)

    @cached_property
    def reports(self) -> Reports:
        log.info("Writing reports to %s", self.output_folder)
        return Reports(self.spark, self.output_folder)

    def once(
        self, study: str, run: Callable[[], DataFrame], *options: object
    ) -> DataFrame:
        """Run a study unless its last run here had these inputs, settings and options, and ended.

        All runs of a study write the same reports, so only the last one started can be reused. Its
        result is stored after ``run`` has written the reports, and so marks them as complete.
        """
        version = self.version_of(STUDY_INPUTS, self.settings, *options)
        folder = SharedPath(self.spark, f"{self.reports.folder}/runs/{study}")
        started = folder.names()
        if not (started and started[-1].endswith(version)):
            started.append(f"{len(started):08d}-{version}")
            (folder / f"{started[-1]}/settings.txt").create(
                repr(self.settings).encode()
            )
        return StoredTable(self.spark, (folder / started[-1]).location).read_or_build(
            run
        )

    def version_of(self, tables: Sequence[str], *choices: object) -> str:
        """A short name for some choices and the state in which this workspace found the tables."""
        for table in tables:
            if table not in self._signatures:
                path = SharedPath(self.spark, table_path(self.data_dir, table))
                self._signatures[table] = path.signature() if path.exists() else ""
        state = [*map(self._signatures.get, tables), *choices]
        return hashlib.sha256(repr(state).encode()).hexdigest()[:16]

    def shared_table(
        self, name: str, inputs: Sequence[str], *choices: object
    ) -> StoredTable:
        """Where other jobs look for something that ``choices`` made of the present ``inputs``."""
        root = self.work_dir or get_application_dir(self.spark)
        return StoredTable(
            self.spark, f"{root}/shared/{name}/{self.version_of(inputs, *choices)}"
        )

    def _shared(
        self,
        name: str,
        inputs: Sequence[str],
        build: Callable[[], DataFrame],
        *choices: object,
    ) -> DataFrame:
        table = self.shared_table(name, inputs, *choices)
        with _build_locks[table.folder.location]:
            return table.read_or_build(build)

    def rated_texts(self, trim: bool = True) -> DataFrame:
        return corpus.rated_texts(
            self.read("reviews", "row_id", "content", "score"), trim=trim
        )

    @cached_property
    def labelled_corpus(self) -> DataFrame:
        """``row_id, text, label``, one row per distinct text."""
        return self._shared(
            "labelled_corpus",
            ["reviews"],
            lambda: corpus.first_of_each_text(self.rated_texts()),
        )

    @cached_property
    def word_rules(self) -> DataFrame:
        def build() -> DataFrame:
            stop_words, lexicon, irregular_forms = map(self.read, WORD_LISTS)
            return word_rules(stop_words, inflected_forms(lexicon, irregular_forms))

        return self._shared("word_rules", WORD_LISTS, build)

    @cached_property
    def normaliser(self) -> Normaliser:
        return Normaliser(self.word_rules)

    @cached_property
    def prepared(self) -> DataFrame:
        """``row_id, clean, label, split, fold`` of every text with words left after cleaning."""

        def build() -> DataFrame:
            parts = run_concurrently(
                self.spark, partial(getattr, self), ["labelled_corpus", "normaliser"]
            )
            return corpus.prepare(*parts, self.settings)

        return self._shared("prepared_corpus", CORPUS_INPUTS, build, self.settings)

    @property
    def train(self) -> DataFrame:
        return self.prepared.filter("split = 'train'")

    @cached_property
    def vocabularies(self) -> DataFrame:
        """The vocabularies of the train folds and, under the test fold, of all train rows."""
        return self._shared(
            "vocabularies", CORPUS_INPUTS, self._learn_vocabularies, self.settings
        )

    def _learn_vocabularies(self) -> DataFrame:
        chosen = self.settings
        limits = chosen.max_terms, chosen.min_reviews_per_term, chosen.term_lengths
        return learn_vocabularies(self.prepared, chosen.all_folds, *limits)

    @property
    def train_vocabulary(self) -> DataFrame:
        return self.vocabularies.filter(f"fold = {TEST_FOLD}").drop("fold")

    def term_features(self, folds: Sequence[int] = (TEST_FOLD,)) -> TermFeatures:
        rows = self.prepared if TEST_FOLD in folds else self.train
        return TermFeatures.of(rows, self.vocabularies, folds)

    def final_examples(self, vectorizer: str) -> Examples:
        """Counts or TF-IDF weights for fitting on all train rows and predicting the test rows."""
        return replace(
            self._final_term_features.examples(vectorizer), seed=self.settings.seed
        )

    @cached_property
    def _final_term_features(self) -> TermFeatures:
        return self.term_features().checkpointed()

    @cached_property
    def word_vectors(self) -> DataFrame:
        return checkpointed(usable_word_vectors(self.read("word_vectors")))

    @property
    def pretrained(self) -> Representation:
        return Representation.pretrained(self.word_vectors)

    def has_word_vectors(self) -> bool:
        """Whether the pre-trained representation can be used; the table may be absent."""
        present = SharedPath(
            self.spark, table_path(self.data_dir, "word_vectors")
        ).exists()
        usable = present and not self.word_vectors.isEmpty()
        log.info(
            "Usable pre-trained word vectors %s", "exist" if usable else "do not exist"
        )
        return usable


def restartable(
    study: Callable[[Workspace], DataFrame],
) -> Callable[[Workspace], DataFrame]:
    """Make a study restartable through :meth:`Workspace.once`."""

    @wraps(study)
    def run(workspace: Workspace) -> DataFrame:
        return workspace.once(
            study.__name__.removeprefix("run_"), lambda: study(workspace)
        )

    return run


class CorpusWorkspace(Workspace):
    """A workspace around any ``row_id, text, label`` corpus, of which nothing is stored."""

    def __init__(self, source: Workspace, texts: DataFrame):
        super().__init__(
            source.spark, source.data_dir, source.work_dir, source.settings
        )
        self._texts = texts

    @cached_property
    def labelled_corpus(self) -> DataFrame:
        return checkpointed(corpus.first_of_each_text(self._texts))

    @cached_property
    def prepared(self) -> DataFrame:
        return checkpointed(
            corpus.prepare(self.labelled_corpus, self.normaliser, self.settings)
        )

    @cached_property
    def vocabularies(self) -> DataFrame:
        return checkpointed(self._learn_vocabularies())
