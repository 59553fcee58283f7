"""trawl: crawl-frontier and page analytics as Spark DataFrame jobs.

The package turns the data side of a polite, domain-scoped web crawler into
set-at-a-time Spark plans: URL normalisation and scoping as Catalyst
expressions, link extraction from captured pages, frontier state transitions
(enqueue, claim, outcomes, retries, stalled claims, domain timers), robots
rules, redirect resolution, content hashing, crawl statistics and Structured
Streaming jobs over the crawl event stream.

Layout:
  functions/  Column-level building blocks (URL parts, HTML attributes, policies)
  operators/  DataFrame -> DataFrame operators
  plans/      multi-step jobs: crawl rounds, BFS, ingestion
  streaming/  Structured Streaming jobs
  sources/    fixed table schemas and readers
  jobs/       one entry point per named job, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
