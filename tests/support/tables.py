"""Read and write a directory of Parquet input tables without Spark."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import plain_text
from tests.support.compare import collect_rows

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_LONG = pa.int64()
_NUMBERS = pa.list_(pa.float64())
COLUMNS = {
    "html_files": dict(
        file_path=_TEXT, site=_TEXT, modified_at=_TIME, raw_bytes=pa.binary()
    ),
    "file_changes": dict(
        change_id=_LONG,
        file_path=_TEXT,
        change_kind=_TEXT,
        changed_at=_TIME,
        logged_at=_TIME,
        raw_bytes=pa.binary(),
    ),
    "pages": dict(page_id=_LONG, html=_TEXT),
    "documents": dict(doc_id=_LONG, text=_TEXT),
    "plain_texts": dict(file_path=_TEXT, site=_TEXT, body=_TEXT),
    "paragraph_words": dict(
        label=_TEXT, site=_TEXT, fetched_at=_TIME, words=pa.list_(_TEXT)
    ),
    "topic_mixes": dict(label=_TEXT, shares=_NUMBERS),
    "word_rows": dict(
        label=_TEXT, words_count=pa.int32(), word=_TEXT, weight=pa.float64()
    ),
    "saved_vocabulary": dict(word=_TEXT, word_id=_LONG),
    "topic_model": dict(bucket_no=_LONG, weights=_NUMBERS),
    "lexicon": dict(entry=_TEXT, origin=_TEXT),
    "stop_words": dict(entry=_TEXT),
    "keyword_lines": dict(line_text=_TEXT, line_no=_LONG),
    "search_requests": dict(request_id=_LONG, asked_at=_TIME, terms=pa.list_(_TEXT)),
}


class Tables:
    def __init__(self, folder: Path) -> None:
        self.folder = str(folder)

    @classmethod
    def write(cls, folder: Path, rows: dict[str, list[tuple]]) -> Tables:
        for name, columns in COLUMNS.items():
            table = pa.Table.from_pylist(
                [dict(zip(columns, row)) for row in rows.get(name, [])],
                pa.schema(columns),
            )
            pq.write_table(table, folder / f"{name}.parquet")
        return cls(folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def rows(self, name: str, *columns: str) -> list[tuple]:
        return collect_rows(
            pq.read_table(self.path(name), columns=list(columns or COLUMNS[name]))
        )

    def column(self, name: str, column: str) -> list:
        return [value for value, in self.rows(name, column)]

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in COLUMNS:
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{self.path(name)}')"
                )
            return pa.table(connection.sql(statement))

    @cached_property
    def dictionary(self) -> plain_text.Dictionary:
        return plain_text.Dictionary(
            self.column("lexicon", "entry"), self.column("stop_words", "entry")
        )

    @cached_property
    def files(self) -> dict[str, bytes | None]:
        return dict(self.rows("html_files", "file_path", "raw_bytes"))

    @cached_property
    def site_words(self) -> dict[str, list[str]]:
        """Tokens extracted from the HTML files, keyed by paragraph label."""
        return {
            label: words
            for label, _, words in plain_text.ingest(self.files, self.dictionary)
        }

    @cached_property
    def archive(self) -> dict[str, list[str]]:
        """Non-null, non-empty tokens of archived paragraphs, keyed by label. Paragraphs with none are omitted."""
        rows = self.rows("paragraph_words", "label", "words")
        return {
            label: valid_words
            for label, words in rows
            if (valid_words := [word for word in words or [] if word])
        }

    @cached_property
    def older_archive(self) -> dict[str, list[str]]:
        """The model training set: paragraphs in ``archive`` fetched before March 2024."""
        fetched_at = dict(self.rows("paragraph_words", "label", "fetched_at"))
        cutoff = datetime(2024, 3, 1)
        return {
            label: words
            for label, words in self.archive.items()
            if fetched_at[label] and fetched_at[label] < cutoff
        }
