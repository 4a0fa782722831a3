"""fleetscope: batch and streaming analytics for shared-vehicle fleet events on Spark.

The library turns vehicle events (rentals, returns and position updates sent by
scooters, bikes and cars of several providers) into running counts, windowed
counts, reconstructed trips, trip sequence errors, parking time cut into grid
slices and hourly fleet availability. Every job is a DataFrame-to-DataFrame
function, so the same logic serves historical tables and live streams.
"""

__all__ = ["schemas", "session"]
