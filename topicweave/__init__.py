"""topicweave: turn message-topic archives and streams into analytics-ready tables on Spark.

The package is organised by role:

* ``sources``   - topic tables, Kafka, socket, rate and file streams.
* ``functions`` - column-level codecs: invoice JSON, bare Avro datums, IPv4 and time text.
* ``operators`` - DataFrame -> DataFrame transforms (invoices, flows, words, topics,
                  synthetic tables, graphs).
* ``streaming`` - checkpointed streaming jobs and merge tables.
* ``sinks``     - console, file, topic-table and Kafka writers.
* ``plans``     - one function per named query, taking ``(spark, data_dir)``.
* ``cli``       - command line for the generators and the invoice flattening stream.
* ``session``   - checkpoint folder resolution and cluster settings.

Every transform is a plain DataFrame function, so the same code runs on batch and
streaming input; planning and execution are left to Spark.
"""

__version__ = "0.1.0"
