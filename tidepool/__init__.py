"""tidepool: batch and streaming analytics for text lines, topic logs and ad events on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions plus job functions that read a
folder of landing-zone tables.  Every operator is expressed with the DataFrame API so that
Catalyst plans it: filters and projections reach the Parquet scan, aggregations combine on the
map side, and only the few stateful streaming steps run Python on executors.

Sub-packages:

* ``functions``  column expressions (tokenizing, UTF-8 repair, line splitting, event records)
* ``sources``    readers for tables, landed files, topic logs, generated and user-defined sources
* ``operators``  aggregations, running totals, sketches, compaction, quality checks
* ``sinks``      labelled text, topic messages, exactly-once files, key-value upserts
* ``streaming``  running Structured Streaming queries and their per-key state
* ``plans``      end-to-end jobs over the landing-zone tables
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Send this package's functions to executors by value.

    Pandas UDFs, state functions and the user-defined source are defined in this package; with
    by-value pickling, executors need not have the package installed or on their path.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
