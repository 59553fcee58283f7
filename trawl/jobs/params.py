"""Default parameters of the named jobs.

Every job that needs "now" takes it as an explicit timestamp (UTC), so reruns
give the same answer.  These defaults are the reporting times the named jobs
use when called with just a session and a tables folder.
"""

AS_OF = "2024-03-10 00:00:00"        # reporting time for queue, retry and robots-cache jobs
ROUND_AT = "2024-03-16 00:00:00"     # time of the single crawl round whose outcomes are listed
STARTED_AT = "2024-03-01 00:00:00"   # crawl start, for the summary's duration line
CHANGE_CUT = "2024-03-08 00:00:00"   # boundary between the two crawls compared by content_changes
BACKOFF_WINDOW_HOURS = 1             # look-back of domain-level backoff
WORKERS = 16                         # workers the frontier is split between
SNAPSHOTS_KEPT = 3                   # captures kept per URL by versioned storage
RECRAWL_DEFAULT_DAYS = 7             # re-crawl interval of URLs never seen changing
SPA_MIN_CHARS = 2000                 # body size above which an anchor-less page looks script-rendered
