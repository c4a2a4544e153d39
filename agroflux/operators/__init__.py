"""DataFrame-to-DataFrame operators; each serves tables and streams alike
unless its docstring says otherwise."""
