"""Quality checks, profiling and market risk for daily price panels, as Spark jobs.

The package is organised by role:

* ``functions``  -- column expressions (missing values, ISO dates, rules, quantiles)
* ``operators``  -- DataFrame -> DataFrame operators (quality, returns, risk, profiling)
* ``sources``    -- readers and writers (CSV extracts, JDBC, files, working folders)
* ``streaming``  -- Structured Streaming jobs over the incremental price feed
* ``plans``      -- end-to-end jobs that read stored tables and run the operators
"""

from pricelens.schema import PanelColumns, DEFAULT_COLUMNS

__all__ = ["PanelColumns", "DEFAULT_COLUMNS"]
