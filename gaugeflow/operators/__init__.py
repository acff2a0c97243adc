"""DataFrame -> DataFrame operators; each is a plain Spark plan over readings, partials or results."""
