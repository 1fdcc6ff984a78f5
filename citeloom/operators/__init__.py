"""DataFrame transformations for the individual pipeline steps, from source files to answers."""
