"""Structured Streaming jobs that consume the topic.

Each consumer takes a topic, an output folder and a `StreamRun`, and returns its output as of the
end of the run. Consumers can be stopped and restarted at any point. Functions that take
`(spark, data_dir)` replay a snapshot's message log through a consumer.
"""
