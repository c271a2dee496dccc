"""lotflow: vehicle-marketplace loads as Spark DataFrame jobs.

Stored feed responses are validated, flattened and cleaned, merged into a
de-duplicated text archive, landed as all-text tables and published into a
six-table warehouse (makes, models, vehicles, odometer readings, auction
listings and daily views), inserting only rows that are new.
"""

__version__ = "0.1.0"
