"""tunelog: a listening history built from player snapshots with Spark.

Raw player snapshots are checked, flattened, freed of repeats within a
time-to-live and published as play messages; messages are decoded, given
calendar columns, width-checked and appended to a history table; reports
count plays per song, day, hour, device, artist and context.
"""

__version__ = "0.1.0"
