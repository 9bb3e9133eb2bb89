"""DataFrame operators. Each takes and returns DataFrames and works the same
on a batch or a streaming DataFrame unless its docstring says otherwise."""
