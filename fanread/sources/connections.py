"""Where reads connect: JDBC settings or a caller-supplied connection factory.

* :class:`JdbcSettings` -- URL, driver class and properties. Reads go through
  Spark's own JDBC source: every task opens a JDBC connection in the executor
  JVM.
* :class:`ConnectionFactory` -- a picklable callable returning a Python DB-API
  connection. Only the callable is shipped; each task calls it to open its own
  connection, so no open connection ever leaves the driver. Key values are
  bound as parameters.

:class:`ConnectionChoice` keeps whichever of the two was set last.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from dataclasses import dataclass, field
from typing import Any, Callable, Mapping, Sequence

from .dialects import Dialect, DuckDBDialect, SQLiteDialect, dialect_for_url


@dataclass(frozen=True)
class JdbcSettings:
    url: str
    driver: str | None = None
    user: str | None = None
    password: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    dialect: Dialect | None = None

    def properties(self) -> dict[str, str]:
        """JDBC properties; rows are fetched 10,000 at a time unless ``fetchsize`` is given,
        since some drivers otherwise hold a whole result set in the executor."""
        props = {"fetchsize": "10000"}
        props.update({str(k): str(v) for k, v in self.options.items()})
        if self.driver:
            props["driver"] = self.driver
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        return props

    def sql_dialect(self) -> Dialect:
        return self.dialect or dialect_for_url(self.url)


#: Stands for a bound value until the driver's own placeholder replaces it; no SQL text can hold it.
MARK = "\x00"


def placeholders(sql: str, paramstyle: str) -> str:
    """``sql`` with a driver's placeholders for the values marked by MARK."""
    if paramstyle == "qmark":
        return sql.replace(MARK, "?")
    if paramstyle in ("format", "pyformat"):
        # These drivers read every other per cent sign as the start of a placeholder unless it is doubled.
        return sql.replace("%", "%%").replace(MARK, "%s")
    if paramstyle in ("numeric", "named"):
        first, *rest = sql.split(MARK)
        name = ":p" if paramstyle == "named" else ":"
        return first + "".join(f"{name}{i}{text}" for i, text in enumerate(rest, 1))
    raise ValueError(f"unknown paramstyle {paramstyle!r}")


def bind(sql: str, values: Sequence[Any], paramstyle: str) -> tuple[str, Sequence[Any] | Mapping[str, Any]]:
    """The statement and its values in the form that a driver takes."""
    if not values:
        return sql, []
    return placeholders(sql, paramstyle), {f"p{i}": v for i, v in enumerate(values, 1)} if paramstyle == "named" else list(values)


@dataclass(frozen=True)
class ConnectionFactory:
    """A picklable ``connect()`` that each task calls to open its own connection."""

    connect: Callable[[], Any]
    dialect: Dialect = field(default_factory=DuckDBDialect)
    #: How the driver marks bound values: the ``paramstyle`` of its module.
    paramstyle: str = "qmark"

    def __post_init__(self) -> None:
        placeholders("", self.paramstyle)

    def sql_dialect(self) -> Dialect:
        return self.dialect


class DuckDBFile:
    """Opens a DuckDB database file read-only.

    Within one Python worker the database instance is opened once, until
    another is needed, and each call returns a fresh cursor on it, so tasks
    that reuse a worker skip the open cost. Many worker processes may read the same file at once;
    ``threads`` bounds the database's own threads in each of them, since
    Spark already runs one task per core. ``memory`` bounds its buffers, which
    would otherwise take most of the machine in every process; larger sorts
    and aggregations go to files in the process's own temp folder.
    """

    _instances: dict[tuple, Any] = {}
    _lock = threading.Lock()

    def __init__(self, path: str, threads: int | None = None, memory: str = "384MB"):
        self.path = str(path)
        self.threads = threads
        self.memory = memory

    def __call__(self):
        import duckdb

        with DuckDBFile._lock:
            db = DuckDBFile._instances.get(self._settings())
            if db is None:
                config = {"threads": self.threads} if self.threads else {}
                db = duckdb.connect(self.path, read_only=True, config=config)
                # Set afterwards, as a file that is open can only be opened again with the same configuration.
                # The database makes the folder when it needs it and removes it again.
                db.execute(f"SET temp_directory = '{tempfile.gettempdir()}/duckdb-{uuid.uuid4().hex}'")
                db.execute(f"SET memory_limit = '{self.memory}'")
                # Buffers of earlier databases go as soon as nothing reads them any more.
                DuckDBFile._instances = {self._settings(): db}
        return db.cursor()

    def _settings(self) -> tuple:
        return self.path, self.threads, self.memory

    def __eq__(self, other):
        return isinstance(other, DuckDBFile) and other._settings() == self._settings()

    def __hash__(self):
        return hash(("duckdb", *self._settings()))

    def __repr__(self):
        return f"DuckDBFile({self.path!r})"


class SQLiteFile:
    """Opens a SQLite database file read-only (URI mode)."""

    def __init__(self, path: str):
        self.path = str(path)

    def __call__(self):
        import sqlite3

        return sqlite3.connect(f"file:{self.path}?mode=ro", uri=True, check_same_thread=False)

    def __repr__(self):
        return f"SQLiteFile({self.path!r})"


def duckdb_file(path: str, threads: int | None = None, memory: str = "384MB") -> ConnectionFactory:
    return ConnectionFactory(DuckDBFile(path, threads, memory), DuckDBDialect())


def sqlite_file(path: str) -> ConnectionFactory:
    return ConnectionFactory(SQLiteFile(path), SQLiteDialect())


class ConnectionChoice:
    """Connection settings or a factory; whichever was given last is used."""

    def __init__(self) -> None:
        self._current: JdbcSettings | ConnectionFactory | None = None

    def with_settings(self, settings: JdbcSettings) -> "ConnectionChoice":
        out = ConnectionChoice()
        out._current = settings
        return out

    def with_factory(self, factory: ConnectionFactory | Callable[[], Any]) -> "ConnectionChoice":
        out = ConnectionChoice()
        out._current = factory if isinstance(factory, ConnectionFactory) else ConnectionFactory(factory)
        return out

    @property
    def current(self) -> JdbcSettings | ConnectionFactory | None:
        return self._current
