"""Column functions. All but `custom` are built-in expressions that stay inside generated code."""
