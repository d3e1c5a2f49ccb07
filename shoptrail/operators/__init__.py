"""DataFrame-to-DataFrame transformations.

None writes output, but some eagerly detect hot keys or materialize an intermediate table.
"""
