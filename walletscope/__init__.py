"""walletscope: wallet-behaviour analytics for an account-based blockchain, on Spark.

The package turns landed blocks, receipts and transaction messages into a
transaction lake, profiles and scores every sending wallet, keeps running
per-wallet state over a message stream, grades and rate-limits alerts, and
trains and applies wallet classifiers with MLlib.

Layout:

* ``sources``   -- readers for the lake, landed blocks, receipts and topics.
* ``functions`` -- Column expressions: scores, severity, hex and wei codecs.
* ``operators`` -- DataFrame -> DataFrame building blocks (aggregates, joins,
  running state, rate limiting, alert rendering, data quality).
* ``streaming`` -- Structured Streaming jobs built from the same operators.
* ``learning``  -- clustering, labels, features and classifiers (MLlib).
* ``plans``     -- end-to-end jobs over a folder of tables.
"""

__version__ = "0.1.0"
