"""sightline: track JSON records across repeated snapshots of public registers on Spark.

The library ingests dump pages, stores each distinct payload once by content hash, logs every
sighting, merges record versions into entities, and derives each entity's lifecycle: when its
latest unbroken run of snapshots began, when it dropped out, and what it last looked like.
Reports, a keyed response cache and streaming ingest are built on the same DataFrames.
"""

__version__ = "0.1.0"
