"""textflow: text analytics over documents, news pages and message logs, built on Spark.

The package turns layout regions into text blocks, extracts entity mentions into a
graph that links each entity to the documents it appears in, scores polarity and
subjectivity with a word lexicon, extracts articles from fetched news pages, and
indexes block text for ranked search. Every operator is a function from DataFrames
to a DataFrame, usable in batch jobs and inside Structured Streaming micro-batches.

Layout:
    sources/    reading and writing tables, message logs and files
    functions/  column expressions (terms, message decoding, file names, HTML)
    operators/  DataFrame -> DataFrame building blocks
    plans/      named jobs over a folder of tables, one function per job
    streaming/  Structured Streaming jobs with checkpoints and idempotent sinks
"""

__version__ = "0.1.0"
