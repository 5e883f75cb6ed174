"""Column expressions and in-task kernels shared by the operators."""
