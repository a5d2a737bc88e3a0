"""Shared inputs of the jobs: the catalogue, its documents and their analysis."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analysis as A
from ..operators import documents as D
from ..session import checkpoint_root, ship_package, staged
from ..sources.catalog import Catalog


def open_catalog(spark: SparkSession, source_dir: str) -> Catalog:
    """The catalogue at ``source_dir``, with the session ready for the jobs."""
    ship_package(spark)
    checkpoint_root(spark)
    return Catalog(spark, source_dir)


@dataclass
class MovieIndex:
    """The movies documents of a catalogue and their analysed text.

    Each piece is built lazily once per job, so a job that needs the term
    table and the field lengths analyses the text once. ``fields`` limits the
    analysis to the fields a search looks at.
    """

    catalog: Catalog
    fields: Sequence[str] = A.MOVIE_TEXT_FIELDS
    _docs: DataFrame | None = field(default=None, init=False)
    _analysed: DataFrame | None = field(default=None, init=False)
    _terms: DataFrame | None = field(default=None, init=False)

    def docs(self) -> DataFrame:
        if self._docs is None:
            c = self.catalog
            self._docs = D.movies_full(c.film_work(), c.person_film_work(), c.person(),
                                       c.genre_film_work(), c.genre())
        return self._docs

    def analysed(self) -> DataFrame:
        """``id, field, element, value, terms`` (materialised once)."""
        if self._analysed is None:
            self._analysed = staged(A.with_terms(A.field_values(self.docs(), self.fields)), "analysed")
        return self._analysed

    def terms(self) -> DataFrame:
        if self._terms is None:
            self._terms = A.terms_of_values(self.analysed())
        return self._terms

    def lengths(self) -> DataFrame:
        return A.field_lengths(self.analysed())

    def fuzzy_terms(self) -> DataFrame:
        """``id, field, term, tf`` over the fuzzy-search fields, tf over elements."""
        from ..operators.search import doc_field_terms
        return doc_field_terms(self.terms(), fields=A.FUZZY_FIELDS)

    def fuzzy_lengths(self) -> DataFrame:
        return self.lengths().where(F.col("field").isin(list(A.FUZZY_FIELDS)))
