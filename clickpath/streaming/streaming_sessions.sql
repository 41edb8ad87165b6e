{{sessions_fixed_timeout}}
