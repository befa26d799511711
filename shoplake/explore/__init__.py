"""Tools for exploring tables whose schema is not known in advance."""
