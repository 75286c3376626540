"""Generic table operators: they take column names and know nothing of seismology."""
