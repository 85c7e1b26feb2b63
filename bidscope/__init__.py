"""bidscope: Spark jobs and reports over MEV-Boost relay bid data.

Relays report, for each 12-second slot, the block bids that builders sent them.
This package ingests those relay responses, keeps a registry of builders,
maintains each builder's best bid per slot and relay at exact wei precision
(with zero rows for registered builders that did not bid), and derives
per-builder series, relay coverage and auction analytics.

Layout:

* ``functions`` - column expressions (exact wei/ETH units, the slot clock,
  relay-response parsing rules, name normalisation).
* ``sources``   - table readers with fixed schemas, table writers, and a
  Python data source that fetches relay answers across the cluster.
* ``operators`` - pure ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - reports and jobs wired to a folder of stored tables.
* ``streaming`` - Structured Streaming versions of the collection and
  processing jobs.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's UDFs and data sources by value.

    Python workers then need no installed copy of the package: the few
    functions that run inside tasks travel with the task, as they would
    with ``--py-files``.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
