"""plinth: batch and streaming analytics jobs on Spark DataFrames.

The library turns raw line-oriented inputs (trending-video snapshots, order
files, sensor gateway uploads, application logs, numeric text) and stored
binary files into typed tables and reports:

* ``plans.trending``   category reach, dislike growth and controversy rankings
* ``plans.revenue``    mean, summary and median revenue per month and device
* ``plans.keyed``      sensor import into a keyed table, batch key lookups and audits
* ``plans.integrity``  damaged-region location in text files, block-wise checksums
* ``plans.vectors``    numeric text to dense vectors, k-means over them
* ``streaming``        incremental versions of the reports over arriving files

Every job is a DataFrame-to-DataFrame function; readers live in ``sources``
and writers in ``sinks``.
"""

__version__ = "0.1.0"
