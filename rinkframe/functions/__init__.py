"""Column expressions shared by the operators: game state, rink grid, labels, clocks."""
