"""millrace: Spark jobs that take messy operational data to trusted tables and predictions.

Three linked domains are covered:

* products scraped from vendor feeds: landing, validation, de-duplication, clean-zone upserts
  and quarantine, plus the warehouse product dimension and inventory analytics;
* factory sensors reporting over a message stream: stream de-duplication and validation,
  the reading fact and its dashboard and data-quality queries;
* equipment with service and failure history: point-in-time features, an offline and an
  online feature store, a failure classifier and maintenance advice.

Sub-packages:

* ``functions`` -- ``Column -> Column`` rules (bands, flags, parsing, rounding);
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks;
* ``sources`` -- declared schemas, readers and writers (lake, raw zone, time series, JDBC);
* ``streaming`` -- the Structured Streaming consumer and publisher;
* ``plans`` -- the named queries, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
