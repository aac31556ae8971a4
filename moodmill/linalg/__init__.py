"""Feature rows as blocks of NumPy arrays, for arithmetic that SQL expressions cannot do."""
