"""Training, tuning, scoring and persistence for MLlib random forests.

Examples are `sample_id, label, features` rows with a unique id. The jobs store `features` as sparse
MLlib vectors; arrays of doubles are also supported.
"""
