SELECT borough,
       count(*) FILTER (WHERE hour(created_date) = 0) AS h00,
       count(*) FILTER (WHERE hour(created_date) = 1) AS h01,
       count(*) FILTER (WHERE hour(created_date) = 2) AS h02,
       count(*) FILTER (WHERE hour(created_date) = 3) AS h03,
       count(*) FILTER (WHERE hour(created_date) = 4) AS h04,
       count(*) FILTER (WHERE hour(created_date) = 5) AS h05,
       count(*) FILTER (WHERE hour(created_date) = 6) AS h06,
       count(*) FILTER (WHERE hour(created_date) = 7) AS h07,
       count(*) FILTER (WHERE hour(created_date) = 8) AS h08,
       count(*) FILTER (WHERE hour(created_date) = 9) AS h09,
       count(*) FILTER (WHERE hour(created_date) = 10) AS h10,
       count(*) FILTER (WHERE hour(created_date) = 11) AS h11,
       count(*) FILTER (WHERE hour(created_date) = 12) AS h12,
       count(*) FILTER (WHERE hour(created_date) = 13) AS h13,
       count(*) FILTER (WHERE hour(created_date) = 14) AS h14,
       count(*) FILTER (WHERE hour(created_date) = 15) AS h15,
       count(*) FILTER (WHERE hour(created_date) = 16) AS h16,
       count(*) FILTER (WHERE hour(created_date) = 17) AS h17,
       count(*) FILTER (WHERE hour(created_date) = 18) AS h18,
       count(*) FILTER (WHERE hour(created_date) = 19) AS h19,
       count(*) FILTER (WHERE hour(created_date) = 20) AS h20,
       count(*) FILTER (WHERE hour(created_date) = 21) AS h21,
       count(*) FILTER (WHERE hour(created_date) = 22) AS h22,
       count(*) FILTER (WHERE hour(created_date) = 23) AS h23
FROM service_requests GROUP BY borough
