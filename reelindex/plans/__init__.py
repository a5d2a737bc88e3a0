"""Job plans: the sync cycle and the runnable jobs built from the operators."""
