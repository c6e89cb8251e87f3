"""Column expressions. All of them run in the JVM and return null for unparseable input."""

from pyspark.sql import Column

ColumnOrName = Column | str
