SELECT DISTINCT ticker FROM daily WHERE listed
