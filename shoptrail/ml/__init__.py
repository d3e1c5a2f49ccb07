"""Feature encoding, exact splits, k-means and the random forest conversion model.

Models read their input from an ``array<double>`` column named ``features``.
"""
