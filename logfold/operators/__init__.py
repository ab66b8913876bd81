"""DataFrame operators. Each is a ``DataFrame -> DataFrame`` function with
its column names as parameters; batch and streaming inputs share them
unless the docstring says otherwise."""
