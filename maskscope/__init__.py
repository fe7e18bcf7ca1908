"""maskscope: masked-id audits of advertising pixel logs on Apache Spark.

Given a client's event tables, a date window and a sheet of channel rules, the
library measures how much traffic carries an anonymised cookie id, broken down
by event table, marketing channel, publisher site and browser family, plus
data-quality, trend and streaming jobs over the same logs.
"""

__version__ = "0.1.0"
