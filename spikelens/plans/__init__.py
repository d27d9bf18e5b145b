"""End-to-end jobs over a folder of input tables.

Every public job takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` with their declared schemas, performs its stores under
the session's workspace (see ``spikelens.workspace``) and returns a
DataFrame of its result.
"""
